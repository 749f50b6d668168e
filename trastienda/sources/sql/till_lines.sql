-- The lines of the till files with their fields typed, and whether each is sound.
WITH split AS (
    SELECT *, list_transform(string_split(texto, ','), lambda field: nullif(field, '')) AS f
    FROM {{landed_lines}}
    WHERE fuente = 'pos_ventas' AND linea > 1 AND texto <> ''
)
SELECT
    id_archivo, linea, texto,
    try_cast(f[1] AS BIGINT) AS id_venta,
    f[2] AS created_at,
    try_cast(f[3] AS BIGINT) AS id_tienda,
    try_cast(f[4] AS BIGINT) AS id_cliente,
    f[5] AS id_producto,
    try_cast(f[6] AS INT) AS cantidad,
    try_cast(f[7] AS DECIMAL(10, 2)) AS precio_unitario,
    regexp_full_match(
        texto, '([+-]?\d+)?,[^,]*(,([+-]?\d+)?){2},[^,]*,([+-]?\d+)?,([+-]?\d+(\.\d+)?)?'
    )
    AND (f[1] IS NULL) = (id_venta IS NULL)
    AND (f[3] IS NULL) = (id_tienda IS NULL)
    AND (f[4] IS NULL) = (id_cliente IS NULL)
    AND (f[6] IS NULL) = (cantidad IS NULL)
    AND (f[7] IS NULL) = (precio_unitario IS NULL) AS sound
FROM split
