SELECT
    nombre, categoria,
    sum(cantidad)::BIGINT AS unidades_vendidas, sum(total_venta)::DECIMAL(20, 2) AS ingresos
FROM ventas_consolidadas JOIN dim_producto ON sku_unificado = id_producto
GROUP BY ALL
