WITH orders AS (
    SELECT * FROM web_logs
    WHERE event_type = 'purchase' AND order_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY ts, session_id, user_id, total_amount
    ) = 1
), touches AS (
    SELECT *, regexp_extract(lower(referrer), '://([^/?#]*)', 1) AS host
    FROM web_logs
    WHERE event_type = 'page_view' AND regexp_matches(lower(referrer), '^https?://')
), credited AS (
    SELECT o.total_amount, coalesce(first(host ORDER BY t.ts DESC, host), 'direct') AS origen
    FROM orders o
    LEFT JOIN touches t ON (t.session_id = o.session_id OR t.user_id = o.user_id)
        AND t.ts BETWEEN o.ts - INTERVAL 168 HOURS AND o.ts
    GROUP BY o.order_id, o.total_amount
)
SELECT origen, count(*) AS pedidos, coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS ingresos
FROM credited
GROUP BY origen
