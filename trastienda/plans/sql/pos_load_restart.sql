WITH summary AS {{pos_load_run_summary}}
SELECT
    count(*) AS filas_ventas,
    coalesce(sum(cantidad), 0)::BIGINT AS unidades,
    coalesce(sum(total_venta), 0)::DECIMAL(20, 2) AS total_ventas,
    (SELECT count(*) FROM staging_errors) + (SELECT errores FROM summary) AS filas_errores,
    (SELECT nuevo_watermark FROM summary) AS ultimo_timestamp
FROM {{pos_incremental_load}}
