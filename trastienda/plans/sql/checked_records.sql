-- Every till record with its parsed time, SKU and total, and the first rule that it breaks.
SELECT
    r.*,
    if(
        regexp_full_match(created_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND created_at >= '0001', try_cast(created_at AS TIMESTAMP), NULL
    ) AS momento,
    coalesce(momento > TIMESTAMP '2025-01-15 10:00:00', true) AS pending,
    m.sku_unificado,
    cantidad * precio_unitario::DECIMAL(20, 2) AS amount,
    CASE
        WHEN momento IS NULL THEN 'created_at invalido'
        WHEN m.sku_unificado IS NULL
            THEN 'Producto ' || coalesce(id_producto, 'None') || ' no encontrado en mapeo'
        WHEN cantidad IS NULL THEN 'cantidad es nula'
        WHEN cantidad < 0 THEN 'cantidad negativa'
        WHEN precio_unitario < 0 THEN 'precio_unitario negativo'
        WHEN precio_unitario IS NULL THEN 'precio_unitario es nulo'
        WHEN id_venta IS NULL THEN 'id_venta es nulo'
        WHEN t.id_tienda IS NULL THEN 'tienda desconocida'
        WHEN amount >= 100000000 THEN 'total_venta fuera de rango'
    END AS error
FROM ventas_pos r
LEFT JOIN producto_map m ON m.sistema = 'pos' AND m.activo AND m.id_sistema = r.id_producto
LEFT JOIN dim_tienda t ON t.id_tienda = r.id_tienda
