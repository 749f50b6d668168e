WITH records AS (
    SELECT *, min(seq) FILTER (pending AND error IS NULL) OVER (PARTITION BY id_venta) AS winner
    FROM {{checked_records}}
)
SELECT
    seq, id_venta,
    CASE
        WHEN NOT pending THEN 'omitida'
        WHEN error IS NOT NULL THEN 'rechazada'
        WHEN seq = winner THEN 'cargada'
        ELSE 'duplicada'
    END AS resultado,
    winner AS seq_cargada
FROM records
