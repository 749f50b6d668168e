SELECT fecha_venta, count(*) AS num_ventas, sum(total_venta)::DECIMAL(20, 2) AS total
FROM ventas_consolidadas
GROUP BY fecha_venta
ORDER BY total DESC, fecha_venta
