WITH purchases AS (
    SELECT *, date_trunc('month', min(fecha_venta) OVER (PARTITION BY id_cliente))::DATE AS cohorte
    FROM ventas_consolidadas
    WHERE id_cliente IS NOT NULL
), cohorts AS (
    SELECT cohorte, count(DISTINCT id_cliente) AS clientes_cohorte FROM purchases GROUP BY cohorte
)
SELECT
    cohorte,
    date_diff('month', cohorte, fecha_venta)::INT AS meses,
    count(DISTINCT id_cliente) AS clientes_activos,
    clientes_cohorte,
    clientes_activos / clientes_cohorte AS retencion,
    sum(total_venta)::DECIMAL(20, 2) AS ingresos
FROM purchases JOIN cohorts USING (cohorte)
GROUP BY cohorte, meses, clientes_cohorte
