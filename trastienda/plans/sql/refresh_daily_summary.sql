SELECT
    fecha_venta, id_tienda,
    count(*) AS num_transacciones,
    sum(cantidad)::BIGINT AS unidades_vendidas,
    sum(total_venta)::DECIMAL(20, 2) AS total_ventas,
    total_ventas::DOUBLE / num_transacciones AS ticket_promedio,
    count(DISTINCT id_cliente) AS clientes_unicos
FROM {{pos_incremental_load}}
GROUP BY fecha_venta, id_tienda
HAVING bool_or(id_venta IN (SELECT id_venta FROM {{conform_sales}}))
