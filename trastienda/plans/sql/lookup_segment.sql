SELECT
    seq, id_cliente,
    if(id_cliente IS NULL, 'anonimo', coalesce(segmento, 'sin_clasificar')) AS segmento_cliente
FROM ventas_pos LEFT JOIN dim_cliente USING (id_cliente)
