SELECT
    count(*) AS extraidos,
    count(DISTINCT id_venta) FILTER (error IS NULL) AS cargados,
    count(error) AS errores,
    extraidos - cargados - errores AS duplicados,
    coalesce(max(momento), TIMESTAMP '2025-01-15 10:00:00') AS nuevo_watermark
FROM {{checked_records}}
WHERE pending
