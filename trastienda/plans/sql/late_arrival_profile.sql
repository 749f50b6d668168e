WITH marks AS (
    SELECT lote, lag(nuevo_watermark, 1, TIMESTAMP '2025-01-15 10:00:00') OVER in_order AS mark
    FROM {{pos_successive_loads}}
    WINDOW in_order AS (ORDER BY lote)
), nearest AS (
    SELECT
        id_venta, total_venta,
        if(created_at > mark, 0, date_diff('second', created_at, mark) // 86400 + 1) AS dias
    FROM {{valid_facts}} JOIN marks USING (lote)
    QUALIFY row_number() OVER (PARTITION BY id_venta ORDER BY dias, seq) = 1
)
SELECT
    dias, count(*) AS ventas, sum(total_venta)::DECIMAL(20, 2) AS importe,
    sum(count(*)) OVER (ORDER BY dias) / sum(count(*)) OVER () AS cuota_acumulada
FROM nearest ANTI JOIN ventas_consolidadas USING (id_venta)
WHERE dias > 0
GROUP BY dias
