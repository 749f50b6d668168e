SELECT seq, id_venta, error IS NULL AS es_valida, error
FROM (
    SELECT *, CASE
        WHEN id_producto IS NULL THEN 'id_producto es nulo'
        WHEN cantidad IS NULL THEN 'cantidad es nula'
        WHEN cantidad < 0 THEN 'cantidad negativa'
        WHEN precio_unitario < 0 THEN 'precio_unitario negativo'
        WHEN precio_unitario IS NULL THEN 'precio_unitario es nulo'
    END AS error
    FROM ventas_pos
)
