WITH proposals AS (
    SELECT sku_sistema, sku_unificado, id_respuesta, posicion
    FROM {{stock_entries}}
    JOIN producto_map ON sistema = 'inventario' AND activo AND id_sistema = id_producto
    WHERE status = 'success' AND sku_sistema IS NOT NULL
        AND sku_sistema NOT IN (SELECT id_sistema FROM producto_map WHERE sistema = 'pos')
    QUALIFY row_number() OVER (PARTITION BY sku_sistema ORDER BY id_respuesta, posicion) = 1
)
SELECT * EXCLUDE (fecha_creacion) FROM producto_map
UNION ALL
SELECT
    (SELECT coalesce(max(id_mapeo), 0) FROM producto_map)
        + row_number() OVER (ORDER BY id_respuesta, posicion),
    'pos', sku_sistema, sku_unificado, true
FROM proposals
