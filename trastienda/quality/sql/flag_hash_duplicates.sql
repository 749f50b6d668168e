SELECT
    id_venta, dedup_hash,
    if(dedup_hash IS NULL, id_venta, first_value(id_venta) OVER same_hash) AS id_original,
    id_original <> id_venta AS es_duplicado
FROM ventas_consolidadas
WINDOW same_hash AS (PARTITION BY dedup_hash ORDER BY created_at, id_venta)
