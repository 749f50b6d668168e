SELECT
    date_trunc('month', fecha_venta)::DATE AS mes,
    CASE grouping(region, ciudad, id_tienda)
        WHEN 0 THEN 'tienda' WHEN 1 THEN 'ciudad' WHEN 3 THEN 'region' ELSE 'total'
    END AS nivel,
    region, ciudad, id_tienda,
    count(*) AS num_ventas,
    sum(total_venta)::DECIMAL(20, 2) AS total,
    count(DISTINCT id_cliente) AS clientes_unicos
FROM ventas_consolidadas LEFT JOIN dim_tienda USING (id_tienda)
GROUP BY mes, ROLLUP (region, ciudad, id_tienda)
