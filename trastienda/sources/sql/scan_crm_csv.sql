WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(texto || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
        lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
    ) AS f
    FROM {{landed_lines}}
    WHERE fuente = 'crm' AND linea > 1 AND texto <> ''
), lines AS (
    SELECT
        id_archivo, texto,
        if(regexp_full_match(f[1], '[+-]?\d+'), try_cast(f[1] AS BIGINT), NULL) AS id_cliente,
        f[2] AS nombre, f[3] AS email, f[4] AS segmento,
        if(regexp_full_match(f[5], '\d{4}-\d\d-\d\d'), try_cast(f[5] AS DATE), NULL)
            AS fecha_actualizacion,
        regexp_full_match(texto || ',', '(("([^"]|"")*"|[^,"]*),){5}')
        AND (f[1] IS NULL) = (id_cliente IS NULL)
        AND (f[5] IS NULL) = (fecha_actualizacion IS NULL) AS sound
    FROM split
)
SELECT * EXCLUDE (texto, sound) FROM lines WHERE sound
UNION ALL BY NAME
SELECT id_archivo, texto AS linea_corrupta FROM lines WHERE NOT sound
