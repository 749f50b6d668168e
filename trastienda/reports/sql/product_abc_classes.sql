WITH earning AS (
    SELECT id_producto, sum(total_venta)::DECIMAL(20, 2) AS ingresos
    FROM ventas_consolidadas GROUP BY id_producto HAVING ingresos > 0
), ranked AS (
    SELECT
        *, row_number() OVER best_first AS puesto,
        sum(ingresos) OVER best_first AS so_far, sum(ingresos) OVER () AS overall
    FROM earning
    WINDOW best_first AS (ORDER BY ingresos DESC, id_producto)
)
SELECT
    id_producto, ingresos, puesto, so_far::DOUBLE / overall::DOUBLE AS cuota_acumulada,
    CASE
        WHEN so_far - ingresos < 0.80 * overall THEN 'A'
        WHEN so_far - ingresos < 0.95 * overall THEN 'B'
        ELSE 'C'
    END AS clase
FROM ranked
