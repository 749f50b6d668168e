SELECT
    id_venta,
    md5(concat_ws(
        '|', id_tienda, fecha_venta, id_producto, cantidad, total_venta::DOUBLE
    )) AS dedup_hash
FROM ventas_consolidadas
