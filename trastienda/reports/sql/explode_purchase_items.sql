WITH items AS (
    SELECT order_id, generate_subscripts(items, 1) AS posicion, unnest(items) AS item
    FROM web_logs
    WHERE event_type = 'purchase'
)
SELECT order_id, posicion::INT AS posicion, item.*, sku_unificado
FROM items LEFT JOIN producto_map ON sistema = 'pos' AND activo AND id_sistema = item.product_id
