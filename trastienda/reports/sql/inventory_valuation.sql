WITH spans AS (
    SELECT *, coalesce(
        lead(fecha_snapshot) OVER (PARTITION BY sku_unificado, ubicacion ORDER BY fecha_snapshot),
        max(fecha_snapshot) OVER () + 1
    ) AS replaced
    FROM dim_inventario
), carried AS (
    SELECT *, unnest(range(fecha_snapshot, replaced, INTERVAL 1 DAY))::DATE AS fecha FROM spans
)
SELECT
    ubicacion, fecha,
    count(*) AS num_skus,
    count(*) FILTER (fecha_snapshot < fecha) AS skus_arrastrados,
    count(*) FILTER (precio_sugerido IS NULL) AS skus_sin_precio,
    sum(stock)::BIGINT AS unidades,
    sum(stock * coalesce(precio_sugerido, 0)::DECIMAL(20, 2)) AS valor
FROM carried LEFT JOIN dim_producto USING (sku_unificado)
GROUP BY ALL
