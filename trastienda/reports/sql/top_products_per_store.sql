SELECT
    id_tienda,
    (row_number() OVER (PARTITION BY id_tienda ORDER BY sum(total_venta) DESC, id_producto))::INT
        AS puesto,
    id_producto, nombre,
    sum(cantidad)::BIGINT AS unidades_vendidas, sum(total_venta)::DECIMAL(20, 2) AS ingresos
FROM ventas_consolidadas LEFT JOIN dim_producto ON sku_unificado = id_producto
GROUP BY id_tienda, id_producto, nombre
QUALIFY puesto <= 10
