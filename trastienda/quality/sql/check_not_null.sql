WITH tests (tabla, id_fila, posicion, missing) AS (
    SELECT 'ventas_pos', seq, 0, MAP {
        'id_venta': id_venta IS NULL, 'created_at': created_at IS NULL,
        'id_tienda': id_tienda IS NULL, 'id_producto': id_producto IS NULL,
        'cantidad': cantidad IS NULL, 'precio_unitario': precio_unitario IS NULL
    } FROM ventas_pos
    UNION ALL
    SELECT 'crm_clientes', seq, 0, MAP {'id_cliente': id_cliente IS NULL} FROM crm_clientes
    UNION ALL
    SELECT 'inventario_api', id_respuesta, 0, MAP {'ts': ts IS NULL} FROM inventario_api
    UNION ALL
    SELECT 'inventario_api', id_respuesta, posicion, MAP {
        'id_producto': id_producto IS NULL, 'ubicacion': ubicacion IS NULL, 'stock': stock IS NULL
    } FROM {{stock_entries}}
)
SELECT tabla, id_fila, posicion, test.key AS columna
FROM (SELECT *, unnest(map_entries(missing)) AS test FROM tests)
WHERE test.value
