WITH viewed AS (
    SELECT *, min(ts) FILTER (event_type = 'page_view') OVER (PARTITION BY session_id) AS first_view
    FROM web_logs
    WHERE session_id IS NOT NULL AND ts IS NOT NULL
), sessions AS (
    SELECT
        min(ts)::DATE AS fecha, min(device) AS device, first_view,
        min(ts) FILTER (event_type = 'add_to_cart' AND ts >= first_view) AS first_cart,
        max(ts) FILTER (event_type = 'purchase') AS last_purchase
    FROM viewed
    GROUP BY session_id, first_view
)
SELECT
    fecha, device, count(*) AS sesiones, count(first_view) AS con_vista,
    count(first_cart) AS con_carro, count(*) FILTER (last_purchase >= first_cart) AS con_compra,
    count(last_purchase) AS compradoras
FROM sessions
GROUP BY ALL
