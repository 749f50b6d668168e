SELECT id_venta, fecha_venta, anio, mes, dia, trimestre, semana, dia_semana, es_fin_semana
FROM ventas_consolidadas JOIN {{calendar_dimension}} ON fecha = fecha_venta
