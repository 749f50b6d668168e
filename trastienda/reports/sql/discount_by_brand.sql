SELECT
    marca, tipo,
    count(*) AS num_ventas,
    count(*) FILTER (precio_unitario < precio_sugerido) AS ventas_con_descuento,
    sum(cantidad * precio_sugerido::DECIMAL(20, 2)) AS valor_lista,
    sum(total_venta)::DECIMAL(20, 2) AS ingresos,
    (valor_lista - ingresos)::DOUBLE / nullif(valor_lista, 0)::DOUBLE AS descuento
FROM ventas_consolidadas
JOIN dim_tienda USING (id_tienda)
JOIN dim_producto ON sku_unificado = id_producto AND precio_sugerido > 0
GROUP BY marca, tipo
