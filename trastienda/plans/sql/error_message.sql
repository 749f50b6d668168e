SELECT
    seq, id_producto,
    'Producto ' || coalesce(id_producto, 'None') || ' no encontrado en mapeo' AS error
FROM {{map_sku}}
WHERE sku_unificado IS NULL
