WITH daily AS (
    SELECT id_cliente, fecha_actualizacion AS valido_desde, arg_max(segmento, seq) AS segmento
    FROM crm_clientes
    WHERE id_cliente IS NOT NULL AND segmento IS NOT NULL AND fecha_actualizacion IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT *, lag(segmento) OVER (PARTITION BY id_cliente ORDER BY valido_desde) AS previous
    FROM daily
    QUALIFY previous IS DISTINCT FROM segmento
)
SELECT
    id_cliente, valido_desde,
    lead(valido_desde) OVER (PARTITION BY id_cliente ORDER BY valido_desde) AS valido_hasta,
    segmento, previous AS segmento_anterior, valido_hasta IS NULL AS vigente
FROM changes
