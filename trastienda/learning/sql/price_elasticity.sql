WITH points AS (
    SELECT
        categoria, subcategoria, ln(cantidad) AS y,
        ln((precio_unitario * 100)::BIGINT / (precio_sugerido * 100)::BIGINT) AS x
    FROM ventas_consolidadas JOIN dim_producto ON sku_unificado = id_producto
    WHERE cantidad > 0 AND precio_unitario > 0 AND precio_sugerido > 0
), fits AS (
    SELECT
        categoria, subcategoria, count(*) AS num_ventas,
        if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
        if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
        if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, regr_r2(y, x), NULL) AS explained
    FROM points
    GROUP BY ALL
)
SELECT
    categoria, subcategoria, num_ventas,
    if(abs(slope) <= 1e-9, 0, slope) AS elasticidad,
    if(abs(intercept) <= 1e-9, 0, intercept) AS intercepto,
    if(abs(explained) <= 1e-9, 0, explained) AS r2
FROM fits
