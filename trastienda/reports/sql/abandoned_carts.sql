WITH events AS (
    SELECT DISTINCT * FROM web_logs WHERE session_id IS NOT NULL AND ts IS NOT NULL
), carts AS (
    SELECT
        session_id, product_id, max(ts) AS ultima_adicion,
        coalesce(sum(quantity), 0)::BIGINT AS unidades
    FROM events
    WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    session_id, product_id,
    (SELECT min(user_id) FROM events WHERE session_id = c.session_id) AS user_id,
    ultima_adicion, unidades, sku_unificado,
    (unidades * precio_sugerido)::DECIMAL(38, 2) AS valor
FROM carts c
LEFT JOIN producto_map m ON sistema = 'pos' AND m.activo AND id_sistema = product_id
LEFT JOIN dim_producto USING (sku_unificado)
WHERE NOT EXISTS (
    SELECT * FROM events
    WHERE session_id = c.session_id AND event_type = 'purchase' AND ts >= ultima_adicion
)
