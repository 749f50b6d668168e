WITH marked AS (
    SELECT *, min(fecha_snapshot) FILTER (stock > 0) OVER (
        PARTITION BY sku_unificado, ubicacion ORDER BY fecha_snapshot DESC
    ) AS fecha_reposicion
    FROM dim_inventario
)
SELECT
    sku_unificado, ubicacion, min(fecha_snapshot) AS inicio, max(fecha_snapshot) AS fin,
    count(*) AS num_snapshots, fecha_reposicion, (fin - inicio + 1)::INT AS dias
FROM marked
WHERE stock <= 0
GROUP BY sku_unificado, ubicacion, fecha_reposicion
