WITH product AS (
    SELECT
        sku_unificado, activo,
        first_value(sku_unificado) OVER (
            PARTITION BY nombre, categoria, subcategoria, marca
            ORDER BY activo IS NOT TRUE, sku_unificado
        ) AS sku_maestro
    FROM dim_producto
), mapped AS (
    SELECT sku_maestro AS sku, count(*) AS mapeos
    FROM producto_map JOIN product USING (sku_unificado) GROUP BY ALL
), sold AS (
    SELECT sku_maestro AS sku, count(*) AS ventas, sum(total_venta) AS ingresos
    FROM ventas_consolidadas JOIN product ON id_producto = sku_unificado GROUP BY ALL
), snapshot AS (
    SELECT sku_maestro AS sku, least(greatest(sum(stock), -2147483648), 2147483647) AS stock
    FROM dim_inventario JOIN product USING (sku_unificado)
    GROUP BY sku_maestro, ubicacion, fecha_snapshot
), stocked AS (
    SELECT sku, count(*) AS snapshots, sum(stock) AS suma_stock FROM snapshot GROUP BY ALL
)
SELECT
    sku_unificado, sku_maestro,
    activo AND sku_unificado = sku_maestro AS activo,
    coalesce(mapeos, 0) AS mapeos,
    coalesce(ventas, 0) AS ventas,
    coalesce(ingresos, 0)::DECIMAL(20, 2) AS ingresos,
    coalesce(snapshots, 0) AS snapshots,
    coalesce(suma_stock, 0)::BIGINT AS suma_stock
FROM product
LEFT JOIN mapped ON mapped.sku = sku_unificado
LEFT JOIN sold ON sold.sku = sku_unificado
LEFT JOIN stocked ON stocked.sku = sku_unificado
