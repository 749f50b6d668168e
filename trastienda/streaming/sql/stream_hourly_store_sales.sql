SELECT
    id_tienda, date_trunc('hour', created_at) AS hora, count(*) AS num_ventas,
    sum(cantidad)::BIGINT AS unidades, sum(total_venta)::DECIMAL(20, 2) AS total
FROM (SELECT * FROM {{valid_facts}} QUALIFY seq = min(seq) OVER (PARTITION BY id_venta))
GROUP BY ALL
