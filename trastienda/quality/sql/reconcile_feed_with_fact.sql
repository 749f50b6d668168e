WITH sent AS (
    SELECT * FROM {{checked_records}}
    WHERE id_venta IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY id_venta)
)
SELECT
    coalesce(fecha_venta, momento::DATE) AS fecha,
    CASE
        WHEN s.id_venta IS NULL THEN 'solo_origen'
        WHEN f.id_venta IS NULL THEN 'solo_almacen'
        WHEN f.id_tienda = s.id_tienda AND f.cantidad = s.cantidad AND amount = total_venta
            THEN 'igual'
        ELSE 'distinta'
    END AS estado,
    count(*) AS ventas,
    coalesce(sum(amount), 0)::DECIMAL(38, 2) AS importe_origen,
    coalesce(sum(total_venta), 0)::DECIMAL(20, 2) AS importe_almacen
FROM sent f FULL JOIN ventas_consolidadas s ON s.id_venta = f.id_venta
GROUP BY ALL
