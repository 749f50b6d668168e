SELECT * EXCLUDE (seq), count(*) OVER (PARTITION BY id_cliente) AS num_filas
FROM crm_clientes
WHERE id_cliente IS NOT NULL AND fecha_actualizacion IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY fecha_actualizacion DESC, seq DESC) = 1
