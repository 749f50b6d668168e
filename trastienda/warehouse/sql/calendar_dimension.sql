WITH days AS (
    SELECT unnest(generate_series(
        make_date(least(min(year(fecha_venta)), 2025), 1, 1),
        make_date(greatest(max(year(fecha_venta)), 2025), 12, 31),
        INTERVAL 1 DAY
    ))::DATE AS fecha
    FROM ventas_consolidadas
)
SELECT
    fecha,
    year(fecha)::INT AS anio, month(fecha)::INT AS mes, day(fecha)::INT AS dia,
    quarter(fecha)::INT AS trimestre, week(fecha)::INT AS semana,
    (dayofweek(fecha) + 1)::INT AS dia_semana,
    rpad(dayname(fecha), 9, ' ') AS nombre_dia, rpad(monthname(fecha), 9, ' ') AS nombre_mes,
    isodow(fecha) >= 6 AS es_fin_semana, false AS es_festivo, NULL::VARCHAR AS nombre_festivo
FROM days
