SELECT
    id_cliente, segmento, recencia, frecuencia, monto,
    (1 + 5 * (rank() OVER (ORDER BY recencia DESC) - 1) // count(*) OVER ())::INT AS puntaje_r,
    (1 + 5 * (rank() OVER (ORDER BY frecuencia) - 1) // count(*) OVER ())::INT AS puntaje_f,
    (1 + 5 * (rank() OVER (ORDER BY monto) - 1) // count(*) OVER ())::INT AS puntaje_m
FROM {{buying_habits}} LEFT JOIN dim_cliente USING (id_cliente)
