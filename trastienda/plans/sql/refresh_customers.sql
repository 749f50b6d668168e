WITH latest AS (
    SELECT * FROM crm_clientes
    WHERE fecha_actualizacion > DATE '2025-01-08' AND id_cliente IS NOT NULL
        AND coalesce(length(nombre), 0) <= 100 AND coalesce(length(email), 0) <= 150
        AND coalesce(
            segmento IN ('vip', 'premium', 'regular', 'nuevo', 'sin_clasificar', 'anonimo'), true
        )
    QUALIFY row_number() OVER (
        PARTITION BY id_cliente ORDER BY fecha_actualizacion DESC, seq DESC
    ) = 1
)
SELECT
    l.id_cliente, l.nombre, l.email, l.segmento, c.fecha_registro,
    if(c.id_cliente IS NULL, true, c.activo) AS activo
FROM latest l LEFT JOIN dim_cliente c ON c.id_cliente = l.id_cliente
UNION ALL
SELECT * EXCLUDE (ultima_actualizacion) FROM dim_cliente ANTI JOIN latest USING (id_cliente)
