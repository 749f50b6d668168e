WITH records AS {{checked_records}}, marks AS (
    SELECT lote, greatest(
        TIMESTAMP '2025-01-15 10:00:00', (SELECT max(momento) FROM records WHERE lote < d.lote)
    ) AS mark
    FROM (SELECT DISTINCT lote FROM records) d
), runs AS (
    SELECT
        *,
        coalesce(momento > mark, true) AS extracted,
        extracted AND error IS NULL AS loads,
        lote = min(lote) FILTER (loads) OVER (PARTITION BY id_venta)
            AND id_venta NOT IN (SELECT id_venta FROM ventas_consolidadas) AS is_new
    FROM records JOIN marks USING (lote)
)
SELECT
    lote,
    count(*) FILTER (NOT extracted) AS omitidos,
    count(*) FILTER (extracted) AS extraidos,
    count(error) FILTER (extracted) AS errores,
    count(DISTINCT id_venta) FILTER (loads AND is_new) AS insertados,
    count(DISTINCT id_venta) FILTER (loads AND NOT is_new) AS actualizados,
    extraidos - errores - insertados - actualizados AS duplicados,
    greatest(max(mark), max(momento)) AS nuevo_watermark
FROM runs
GROUP BY lote
