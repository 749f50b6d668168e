SELECT
    nombre, count(*) AS num_ventas, sum(total_venta)::DECIMAL(20, 2) AS total,
    total::DOUBLE / num_ventas AS ticket_promedio
FROM {{conform_sales}} JOIN dim_tienda USING (id_tienda)
GROUP BY nombre
ORDER BY total DESC, nombre
