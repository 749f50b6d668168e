SELECT seq, id_producto, sku_unificado, nombre
FROM {{checked_records}} LEFT JOIN dim_producto USING (sku_unificado)
