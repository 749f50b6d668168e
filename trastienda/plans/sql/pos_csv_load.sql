WITH valid AS (
    SELECT l.*, m.sku_unificado, cantidad * precio_unitario::DECIMAL(20, 2) AS amount
    FROM {{till_lines}} l
    JOIN producto_map m ON m.sistema = 'pos' AND m.activo AND m.id_sistema = l.id_producto
    WHERE sound
        AND strftime(try_cast(created_at AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = created_at
        AND created_at >= '0001' AND id_venta IS NOT NULL
        AND id_tienda IN (SELECT id_tienda FROM dim_tienda)
        AND cantidad >= 0 AND precio_unitario >= 0 AND amount < 100000000
    QUALIFY row_number() OVER (PARTITION BY id_venta ORDER BY id_archivo, linea) = 1
)
SELECT
    id_venta, created_at::TIMESTAMP::DATE AS fecha_venta, id_tienda, id_cliente,
    sku_unificado AS id_producto, cantidad, precio_unitario,
    amount::DECIMAL(10, 2) AS total_venta,
    if(id_cliente IS NULL, 'anonimo', coalesce(segmento, 'sin_clasificar')) AS segmento_cliente,
    created_at::TIMESTAMP AS created_at
FROM valid LEFT JOIN dim_cliente USING (id_cliente)
