SELECT id_venta, nombre_tienda, nombre_producto, cantidad, total_venta
FROM {{sales_detail}}
WHERE nombre_tienda IS NOT NULL AND nombre_producto IS NOT NULL
