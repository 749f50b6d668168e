SELECT
    id_venta, fecha_venta, nombre_mes, anio, trimestre, es_fin_semana,
    dim_tienda.nombre AS nombre_tienda, region, ciudad,
    dim_cliente.nombre AS nombre_cliente, email, segmento_cliente,
    dim_producto.nombre AS nombre_producto, categoria, marca,
    cantidad, precio_unitario, total_venta, canal_venta, fuente
FROM ventas_consolidadas
JOIN {{calendar_dimension}} ON fecha = fecha_venta
LEFT JOIN dim_tienda USING (id_tienda)
LEFT JOIN dim_cliente USING (id_cliente)
LEFT JOIN dim_producto ON sku_unificado = id_producto
