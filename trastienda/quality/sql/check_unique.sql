WITH keys AS (
    SELECT 'ventas_pos' AS tabla, id_venta AS id_clave FROM ventas_pos WHERE id_venta IS NOT NULL
    UNION ALL
    SELECT 'crm_clientes', id_cliente FROM crm_clientes WHERE id_cliente IS NOT NULL
    UNION ALL BY NAME
    SELECT 'inventario_api' AS tabla, id_producto, ubicacion, ts::DATE AS fecha
    FROM {{stock_entries}}
    WHERE id_producto IS NOT NULL AND ubicacion IS NOT NULL AND ts IS NOT NULL
)
SELECT *, count(*) AS filas FROM keys GROUP BY ALL HAVING filas > 1
