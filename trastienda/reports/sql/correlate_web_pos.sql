SELECT
    ts, session_id, user_id, order_id, total_amount, id_venta IS NOT NULL AS encontrada,
    id_tienda, total_venta, total_amount = total_venta AS importe_coincide
FROM web_logs LEFT JOIN ventas_consolidadas ON id_venta = order_id
WHERE event_type = 'purchase'
