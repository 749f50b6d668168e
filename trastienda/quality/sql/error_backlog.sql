WITH daily AS (
    SELECT
        error_timestamp::DATE AS fecha, fuente,
        if(
            error_descripcion LIKE 'Producto %'
            AND error_descripcion LIKE '% no encontrado en mapeo',
            'producto sin mapeo', error_descripcion
        ) AS motivo,
        count(*) AS errores,
        count(DISTINCT registro_json) AS registros_distintos,
        count(*) FILTER (procesado IS NOT TRUE) AS pendientes
    FROM staging_errors
    GROUP BY ALL
)
SELECT *, (sum(pendientes) OVER so_far)::BIGINT AS pendientes_acumulados
FROM daily
WINDOW so_far AS (PARTITION BY fuente, motivo ORDER BY fecha NULLS FIRST)
