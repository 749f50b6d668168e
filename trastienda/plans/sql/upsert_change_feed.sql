SELECT
    id_venta,
    CASE
        WHEN s.fecha_venta IS NULL THEN 'insert'
        WHEN s.cantidad = b.cantidad AND s.total_venta = b.total_venta
            AND s.segmento_cliente = b.segmento_cliente THEN 'unchanged'
        ELSE 'update'
    END AS operacion,
    coalesce(s.fecha_venta, b.fecha_venta) AS fecha_venta,
    coalesce(s.precio_unitario, b.precio_unitario) AS precio_unitario,
    s.cantidad AS cantidad_antes, b.cantidad,
    s.total_venta AS total_antes, b.total_venta,
    s.segmento_cliente AS segmento_antes, b.segmento_cliente
FROM {{conform_sales}} b
LEFT JOIN ventas_consolidadas s USING (id_venta)
