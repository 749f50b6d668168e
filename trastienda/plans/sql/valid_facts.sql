-- Every valid till record as a fact row, with its place in the feed.
SELECT
    seq, lote, pending, id_venta,
    momento::DATE AS fecha_venta,
    id_tienda, id_cliente,
    sku_unificado AS id_producto,
    cantidad, precio_unitario,
    try_cast(amount AS DECIMAL(10, 2)) AS total_venta,
    'tienda' AS canal_venta,
    if(id_cliente IS NULL, 'anonimo', coalesce(segmento, 'sin_clasificar')) AS segmento_cliente,
    momento AS created_at,
    'pos' AS fuente,
    md5(concat_ws(
        '|', id_tienda, fecha_venta, sku_unificado, cantidad, total_venta::DOUBLE
    )) AS dedup_hash
FROM {{checked_records}}
LEFT JOIN dim_cliente USING (id_cliente)
WHERE error IS NULL
