WITH latest AS (
    SELECT sku_unificado, ubicacion, fecha_snapshot, stock, stock_minimo
    FROM dim_inventario
    WHERE regexp_full_match(ubicacion, 'TIENDA_\d{1,18}')
    QUALIFY fecha_snapshot = max(fecha_snapshot) OVER (PARTITION BY sku_unificado, ubicacion)
), recent AS (
    SELECT * FROM ventas_consolidadas
    WHERE (SELECT max(fecha_snapshot) FROM dim_inventario) - fecha_venta BETWEEN 0 AND 27
), selling AS (
    SELECT latest.*, coalesce(sum(cantidad), 0)::BIGINT AS unidades_28d
    FROM latest
    LEFT JOIN recent ON id_producto = sku_unificado AND id_tienda = ubicacion[8:]::BIGINT
    GROUP BY ALL
)
SELECT *, (
    (greatest(unidades_28d, 0) + 1) // 2 + ceil(1.5 * coalesce(stock_minimo, 0)) - stock
)::BIGINT AS pedido
FROM selling
WHERE pedido > 0
