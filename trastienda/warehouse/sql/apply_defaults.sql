SELECT
    id_cliente, nombre, email, segmento, NULL::DATE AS fecha_registro, true AS activo,
    TIMESTAMP '2025-01-08 00:00:00' AS ultima_actualizacion
FROM crm_clientes
