SELECT * EXCLUDE (ultima_actualizacion) FROM dim_cliente
UNION ALL BY NAME
SELECT id_cliente, nombre, email, segmento, true AS activo
FROM crm_clientes ANTI JOIN dim_cliente USING (id_cliente)
WHERE id_cliente IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY id_cliente)
