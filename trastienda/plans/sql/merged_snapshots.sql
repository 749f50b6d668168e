-- The stock snapshots after the inventory load. New rows have no id here, since any will do.
WITH closing AS (
    SELECT sku_unificado, ubicacion, stock, stock_minimo, ts::DATE AS fecha_snapshot
    FROM {{stock_entries}}
    JOIN producto_map ON sistema = 'inventario' AND activo AND id_sistema = id_producto
    WHERE status = 'success' AND ts > TIMESTAMP '2025-01-14 00:00:00'
        AND length(ubicacion) <= 50 AND stock >= 0
    QUALIFY row_number() OVER (
        PARTITION BY sku_unificado, ubicacion, fecha_snapshot
        ORDER BY ts DESC, id_respuesta DESC, posicion DESC
    ) = 1
)
SELECT
    id_inventario, sku_unificado, ubicacion,
    coalesce(c.stock, s.stock) AS stock,
    if(c.stock IS NULL, s.stock_minimo, c.stock_minimo) AS stock_minimo,
    fecha_snapshot
FROM dim_inventario s FULL JOIN closing c USING (sku_unificado, ubicacion, fecha_snapshot)
