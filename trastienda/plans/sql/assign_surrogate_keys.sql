SELECT
    seq, error,
    (SELECT coalesce(max(id_error), 0) FROM staging_errors)
        + row_number() OVER (ORDER BY seq) AS id_error
FROM {{split_rejected}}
