WITH orphans (restriccion, valor) AS (
    SELECT 'fk_tienda', id_tienda::VARCHAR
    FROM ventas_consolidadas ANTI JOIN dim_tienda USING (id_tienda)
    UNION ALL
    SELECT 'fk_producto', id_producto
    FROM ventas_consolidadas ANTI JOIN dim_producto ON sku_unificado = id_producto
    UNION ALL
    SELECT 'fk_cliente', id_cliente::VARCHAR
    FROM ventas_consolidadas ANTI JOIN dim_cliente USING (id_cliente)
    UNION ALL
    SELECT 'fk_fecha', fecha_venta::VARCHAR FROM ventas_consolidadas WHERE year(fecha_venta) <> 2025
    UNION ALL
    SELECT 'fk_producto_unificado', sku_unificado
    FROM producto_map ANTI JOIN dim_producto USING (sku_unificado)
    UNION ALL
    SELECT 'fk_inv_producto', sku_unificado
    FROM dim_inventario ANTI JOIN dim_producto USING (sku_unificado)
)
SELECT *, count(*) AS filas FROM orphans WHERE valor IS NOT NULL GROUP BY ALL
