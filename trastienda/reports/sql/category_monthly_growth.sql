WITH monthly AS (
    SELECT
        date_trunc('month', fecha_venta)::DATE AS mes, categoria, canal_venta,
        sum(total_venta)::DECIMAL(20, 2) AS ingresos
    FROM ventas_consolidadas LEFT JOIN dim_producto ON sku_unificado = id_producto
    GROUP BY ALL
)
SELECT
    m.*,
    m.ingresos::DOUBLE / nullif(sum(m.ingresos) OVER (PARTITION BY m.mes), 0)::DOUBLE AS cuota,
    p.ingresos AS ingresos_mes_anterior,
    (m.ingresos - p.ingresos)::DOUBLE / nullif(p.ingresos, 0)::DOUBLE AS crecimiento
FROM monthly m
LEFT JOIN monthly p ON p.mes = m.mes - INTERVAL 1 MONTH AND p.canal_venta = m.canal_venta
    AND p.categoria IS NOT DISTINCT FROM m.categoria
