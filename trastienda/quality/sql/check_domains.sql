WITH segments AS (
    SELECT 'dim_cliente', id_cliente, 'segmento', segmento FROM dim_cliente
    UNION ALL
    SELECT 'crm_clientes', seq, 'segmento', segmento FROM crm_clientes
)
SELECT 'dim_tienda' AS tabla, id_tienda AS id_fila, 'tipo' AS columna, tipo AS valor
FROM dim_tienda WHERE tipo NOT IN ('flagship', 'outlet', 'pop-up', 'regular')
UNION ALL
SELECT 'ventas_consolidadas', id_venta, 'canal_venta', canal_venta
FROM ventas_consolidadas WHERE canal_venta NOT IN ('online', 'tienda')
UNION ALL
SELECT 'ventas_consolidadas', id_venta, 'fuente', fuente
FROM ventas_consolidadas WHERE fuente NOT IN ('pos', 'web', 'otros')
UNION ALL
SELECT * FROM segments
WHERE segmento NOT IN ('vip', 'premium', 'regular', 'nuevo', 'sin_clasificar', 'anonimo')
