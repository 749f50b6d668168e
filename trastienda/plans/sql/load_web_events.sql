SELECT ts::DATE AS fecha, * EXCLUDE (items), len(items)::INT AS num_items
FROM (SELECT DISTINCT * FROM web_logs)
WHERE ts > TIMESTAMP '2025-01-15 00:00:00' AND session_id IS NOT NULL
    AND event_type IN ('page_view', 'add_to_cart', 'purchase')
