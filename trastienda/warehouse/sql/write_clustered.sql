WITH written (tabla, moment, id, amount) AS (
    SELECT 'ventas_consolidadas', fecha_venta, id_venta, total_venta FROM ventas_consolidadas
    UNION ALL SELECT 'dim_inventario', fecha_snapshot, id_inventario, stock FROM dim_inventario
    UNION ALL SELECT 'staging_errors', error_timestamp, id_error, 0 FROM staging_errors
)
SELECT
    tabla, date_trunc('month', moment)::DATE AS mes, count(*) AS filas,
    min(id) AS id_min, max(id) AS id_max, sum(amount)::DECIMAL(20, 2) AS suma
FROM written
GROUP BY ALL
