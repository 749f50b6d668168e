WITH steps AS (
    SELECT
        sku_unificado, ubicacion, fecha_snapshot,
        lag(fecha_snapshot) OVER series AS fecha_anterior,
        lag(stock) OVER series AS stock_anterior,
        stock
    FROM dim_inventario
    WHERE regexp_full_match(ubicacion, 'TIENDA_\d{1,18}')
    WINDOW series AS (PARTITION BY sku_unificado, ubicacion ORDER BY fecha_snapshot)
    QUALIFY fecha_anterior IS NOT NULL
), explained AS (
    SELECT steps.*, coalesce(sum(cantidad), 0)::BIGINT AS unidades_vendidas
    FROM steps
    LEFT JOIN ventas_consolidadas
        ON id_tienda = ubicacion[8:]::BIGINT AND id_producto = sku_unificado
        AND fecha_venta > fecha_anterior AND fecha_venta <= fecha_snapshot
    GROUP BY ALL
)
SELECT *, unidades_vendidas + stock - stock_anterior AS diferencia FROM explained
