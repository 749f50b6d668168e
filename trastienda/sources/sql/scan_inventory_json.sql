WITH responses AS (
    SELECT id_archivo, if(json_valid(contenido), contenido, NULL) AS r
    FROM archivos_fuente
    WHERE fuente = 'inventario'
), entries AS (
    SELECT id_archivo, r, unnest(data) AS e, generate_subscripts(data, 1) AS posicion
    FROM (SELECT *, json_extract(r, '$.data[*]') AS data FROM responses)
    WHERE (r ->> '$.status') = 'success'
)
SELECT
    id_archivo,
    posicion::INT AS posicion,
    try_cast(r ->> 'timestamp' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS ts,
    e ->> 'id_producto' AS id_producto,
    e ->> 'sku_sistema' AS sku_sistema,
    e ->> 'ubicacion' AS ubicacion,
    try_cast(e ->> 'stock' AS INT) AS stock,
    try_cast(e ->> 'stock_minimo' AS INT) AS stock_minimo,
    try_cast(e ->> 'ultima_actualizacion' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS ultima_actualizacion
FROM entries
