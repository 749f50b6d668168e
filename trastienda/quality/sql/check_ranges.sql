WITH numbers (tabla, id_fila, posicion, columna, valor) AS (
    SELECT 'ventas_pos', seq, 0, 'cantidad', cantidad::DECIMAL(12, 2) FROM ventas_pos
    UNION ALL
    SELECT 'ventas_pos', seq, 0, 'precio_unitario', precio_unitario FROM ventas_pos
    UNION ALL
    SELECT 'ventas_consolidadas', id_venta, 0, 'cantidad', cantidad FROM ventas_consolidadas
    UNION ALL
    SELECT 'ventas_consolidadas', id_venta, 0, 'precio_unitario', precio_unitario
    FROM ventas_consolidadas
    UNION ALL
    SELECT 'dim_inventario', id_inventario, 0, 'stock', stock FROM dim_inventario
    UNION ALL
    SELECT 'inventario_api', id_respuesta, posicion, 'stock', stock FROM {{stock_entries}}
)
SELECT * FROM numbers WHERE valor < 0
