WITH readings AS (
    SELECT *, coalesce(stock < 1.5 * stock_minimo, false) AS low
    FROM {{stock_entries}}
    WHERE status = 'success' AND ts IS NOT NULL
        AND id_producto IS NOT NULL AND ubicacion IS NOT NULL AND stock IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_producto, ubicacion, ts ORDER BY id_respuesta DESC, posicion DESC
    ) = 1
)
SELECT id_producto, ubicacion, ts, stock, stock_minimo
FROM readings
QUALIFY low AND NOT lag(low, 1, false) OVER (PARTITION BY id_producto, ubicacion ORDER BY ts)
