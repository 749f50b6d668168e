SELECT unnest(generate_series(min(fecha_venta), max(fecha_venta), INTERVAL 1 DAY))::DATE AS fecha
FROM ventas_consolidadas
