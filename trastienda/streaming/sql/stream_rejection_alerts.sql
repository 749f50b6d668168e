SELECT
    id_tienda, momento::DATE AS fecha, count(*) AS filas, count(error) AS errores,
    errores / filas AS tasa, filas >= 5 AND 4 * errores > filas AS alerta
FROM {{checked_records}}
GROUP BY id_tienda, fecha
