WITH latest AS (
    SELECT * FROM dim_inventario
    QUALIFY fecha_snapshot = max(fecha_snapshot) OVER (PARTITION BY sku_unificado, ubicacion)
), sold AS (
    SELECT id_producto AS sku_unificado, sum(cantidad) AS units
    FROM ventas_consolidadas
    WHERE (SELECT max(fecha_snapshot) FROM dim_inventario) - fecha_venta BETWEEN 0 AND 27
    GROUP BY id_producto
)
SELECT
    sku_unificado,
    count(*) AS ubicaciones,
    count(*) FILTER (stock < 1.5 * stock_minimo) AS ubicaciones_bajas,
    sum(stock)::BIGINT AS stock_total,
    coalesce(max(units), 0)::BIGINT AS unidades_28d,
    if(unidades_28d > 0, 28 * stock_total / unidades_28d, NULL) AS dias_cobertura
FROM latest LEFT JOIN sold USING (sku_unificado)
GROUP BY sku_unificado
