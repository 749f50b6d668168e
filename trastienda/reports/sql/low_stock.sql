SELECT nombre, ubicacion, stock, stock_minimo, stock::BIGINT - stock_minimo AS margen
FROM dim_inventario JOIN dim_producto USING (sku_unificado)
WHERE stock < 1.5 * stock_minimo
ORDER BY margen
