WITH events AS (
    SELECT *, lag(ts) OVER (PARTITION BY session_id ORDER BY ts) AS previous
    FROM (SELECT DISTINCT * FROM web_logs WHERE session_id IS NOT NULL AND ts IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (ts > previous + INTERVAL 30 MINUTES) OVER (
        PARTITION BY session_id ORDER BY ts
    ) AS visit
    FROM events
)
SELECT
    session_id, min(ts) AS inicio, max(ts) AS fin, count(*) AS eventos,
    count(*) FILTER (event_type = 'page_view') AS vistas,
    count(*) FILTER (event_type = 'add_to_cart') AS adiciones,
    count(*) FILTER (event_type = 'purchase') AS compras,
    min(user_id) AS user_id
FROM numbered
GROUP BY session_id, visit
