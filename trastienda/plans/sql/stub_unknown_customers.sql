SELECT * EXCLUDE (ultima_actualizacion) FROM dim_cliente
UNION ALL BY NAME
SELECT id_cliente, 'sin_clasificar' AS segmento, true AS activo
FROM (SELECT id_cliente FROM ventas_consolidadas UNION SELECT id_cliente FROM ventas_pos)
ANTI JOIN dim_cliente USING (id_cliente)
WHERE id_cliente IS NOT NULL
