WITH batch AS {{conform_sales}}
SELECT s.* EXCLUDE (carga_timestamp) REPLACE (
    coalesce(b.cantidad, s.cantidad) AS cantidad,
    coalesce(b.total_venta, s.total_venta) AS total_venta,
    coalesce(b.segmento_cliente, s.segmento_cliente) AS segmento_cliente
)
FROM ventas_consolidadas s LEFT JOIN batch b ON b.id_venta = s.id_venta
UNION ALL BY NAME
SELECT * FROM batch ANTI JOIN ventas_consolidadas USING (id_venta)
