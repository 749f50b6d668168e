WITH store_days AS (
    SELECT id_tienda, unnest((SELECT list(fecha) FROM {{date_spine}})) AS fecha FROM dim_tienda
), daily AS (
    SELECT
        d.id_tienda, fecha, count(id_venta) AS num_ventas,
        coalesce(sum(total_venta), 0)::DECIMAL(20, 2) AS total_ventas
    FROM store_days d
    LEFT JOIN ventas_consolidadas s ON s.id_tienda = d.id_tienda AND fecha_venta = fecha
    GROUP BY ALL
)
SELECT
    *,
    (sum(total_ventas) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING))::DECIMAL(20, 2) AS total_7d,
    (sum(total_ventas) OVER in_month)::DECIMAL(20, 2) AS total_mes,
    lag(total_ventas, 7) OVER by_day AS total_semana_anterior
FROM daily
WINDOW
    by_day AS (PARTITION BY id_tienda ORDER BY fecha),
    in_month AS (PARTITION BY id_tienda, date_trunc('month', fecha) ORDER BY fecha)
