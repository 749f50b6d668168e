WITH latest AS (
    SELECT id_cliente, last(segmento ORDER BY fecha_actualizacion, seq) AS segmento
    FROM crm_clientes
    WHERE fecha_actualizacion IS NOT NULL AND segmento IN ('vip', 'premium', 'regular', 'nuevo')
    GROUP BY id_cliente
)
SELECT
    id_venta, fecha_venta, id_cliente,
    s.segmento_cliente AS segmento_anterior, segmento AS segmento_cliente
FROM ventas_consolidadas s JOIN latest USING (id_cliente)
WHERE coalesce(s.segmento_cliente, 'sin_clasificar') = 'sin_clasificar'
