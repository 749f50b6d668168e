SELECT 'dim_tienda' AS tabla, id_tienda::VARCHAR AS clave, nombre FROM dim_tienda
UNION ALL
SELECT 'dim_producto', sku_unificado, nombre FROM dim_producto
UNION ALL
SELECT 'dim_cliente', id_cliente::VARCHAR, nombre FROM dim_cliente
