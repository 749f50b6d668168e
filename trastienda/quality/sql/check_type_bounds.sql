WITH texts (tabla, id_fila, columna, content, longest) AS (
    SELECT 'ventas_pos', seq::VARCHAR, 'id_producto', id_producto, 100 FROM ventas_pos
    UNION ALL
    SELECT 'crm_clientes', seq, unnest(['nombre', 'email', 'segmento']),
        unnest([nombre, email, segmento]), unnest([100, 150, 20])
    FROM crm_clientes
    UNION ALL
    SELECT 'dim_cliente', id_cliente, unnest(['nombre', 'email', 'segmento']),
        unnest([nombre, email, segmento]), unnest([100, 150, 20])
    FROM dim_cliente
    UNION ALL
    SELECT 'dim_tienda', id_tienda, unnest(['nombre', 'region', 'ciudad', 'tipo']),
        unnest([nombre, region, ciudad, tipo]), unnest([100, 50, 50, 30])
    FROM dim_tienda
    UNION ALL
    SELECT 'dim_producto', sku_unificado,
        unnest(['nombre', 'sku_unificado', 'categoria', 'subcategoria', 'marca']),
        unnest([nombre, sku_unificado, categoria, subcategoria, marca]),
        unnest([200, 50, 50, 50, 50])
    FROM dim_producto
)
SELECT tabla, id_fila, columna, length(content)::DECIMAL(21, 2) AS medida
FROM texts WHERE length(content) > longest
UNION ALL
SELECT 'ventas_pos', seq::VARCHAR, 'total_venta', amount::DECIMAL(21, 2)
FROM {{checked_records}} WHERE abs(amount) >= 100000000
