WITH marks (fuente, mark) AS (VALUES
    ('pos_ventas', TIMESTAMP '2025-01-15 10:00:00'),
    ('web_logs', DATE '2025-01-15'),
    ('inventario', DATE '2025-01-14'),
    ('crm', DATE '2025-01-08')
), times (origin, moment) AS (
    SELECT 'pos_ventas', momento FROM {{checked_records}}
    UNION ALL SELECT 'web_logs', ts FROM web_logs
    UNION ALL SELECT 'inventario', ts FROM inventario_api
    UNION ALL SELECT 'crm', fecha_actualizacion FROM crm_clientes
)
SELECT
    fuente,
    greatest(mark, max(moment)) AS ultimo_timestamp,
    if(max(moment) > mark, count(*), 0) AS registros_procesados
FROM marks LEFT JOIN times ON origin = fuente AND coalesce(moment > mark, true)
GROUP BY fuente, mark
