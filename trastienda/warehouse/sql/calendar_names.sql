SELECT id_venta, fecha_venta, nombre_dia, nombre_mes
FROM ventas_consolidadas JOIN {{calendar_dimension}} ON fecha = fecha_venta
