WITH purchases AS (
    SELECT *, [item.quantity * item.price::DECIMAL(20, 2) FOR item IN items] AS amounts
    FROM web_logs
    WHERE event_type = 'purchase'
)
SELECT ts, session_id, order_id, total_amount, list_sum(amounts) AS total_items
FROM purchases
WHERE list_count(amounts) = len(amounts) AND total_items <> total_amount
