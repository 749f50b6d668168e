-- Each customer's recency, frequency and spend.
SELECT
    id_cliente,
    ((SELECT max(fecha_venta) FROM ventas_consolidadas) - max(fecha_venta))::INT AS recencia,
    count(DISTINCT fecha_venta) AS frecuencia,
    sum(total_venta)::DECIMAL(20, 2) AS monto
FROM ventas_consolidadas
WHERE id_cliente IS NOT NULL
GROUP BY id_cliente
