SELECT
    id_venta,
    count(*) AS envios,
    count(DISTINCT (created_at, id_tienda, id_cliente, id_producto, cantidad, precio_unitario))
        AS versiones,
    count(DISTINCT lote) AS lotes,
    min(seq) AS primer_seq,
    concat_ws(
        ',',
        if(count(DISTINCT [created_at]) > 1, 'created_at', NULL),
        if(count(DISTINCT [id_tienda]) > 1, 'id_tienda', NULL),
        if(count(DISTINCT [id_cliente]) > 1, 'id_cliente', NULL),
        if(count(DISTINCT [id_producto]) > 1, 'id_producto', NULL),
        if(count(DISTINCT [cantidad]) > 1, 'cantidad', NULL),
        if(count(DISTINCT [precio_unitario]) > 1, 'precio_unitario', NULL)
    ) AS campos
FROM ventas_pos
WHERE id_venta IS NOT NULL
GROUP BY id_venta
HAVING versiones > 1
