SELECT
    segmento_cliente, count(*) AS num_transacciones, sum(total_venta)::DECIMAL(20, 2) AS total,
    total::DOUBLE / num_transacciones AS ticket_promedio
FROM ventas_consolidadas
GROUP BY segmento_cliente
ORDER BY total DESC, segmento_cliente NULLS LAST
