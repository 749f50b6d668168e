WITH texts AS (
    SELECT id_archivo, unnest(CASE
        WHEN NOT regexp_matches(contenido, '^\s*\[') THEN regexp_split_to_array(contenido, '\r?\n')
        WHEN json_valid(contenido) THEN json_extract(contenido, '$[*]')::VARCHAR[]
        ELSE [contenido]
    END) AS texto
    FROM archivos_fuente
    WHERE fuente = 'web_logs'
), events AS (
    SELECT id_archivo, if(json_valid(texto) AND regexp_matches(texto, '^\s*\{'), texto, NULL) AS e
    FROM texts
    WHERE texto IS NULL OR regexp_matches(texto, '\S')
)
SELECT
    id_archivo,
    e ->> 'event_type' AS event_type,
    try_cast(e ->> 'timestamp' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS ts,
    e ->> 'session_id' AS session_id,
    try_cast(e ->> 'user_id' AS BIGINT) AS user_id,
    e ->> 'device' AS device,
    e ->> 'page' AS page,
    e ->> 'referrer' AS referrer,
    e ->> 'product_id' AS product_id,
    try_cast(e ->> 'quantity' AS INT) AS quantity,
    try_cast(e ->> 'order_id' AS BIGINT) AS order_id,
    try_cast(e ->> 'total_amount' AS DECIMAL(10, 2)) AS total_amount,
    e ->> 'payment_method' AS payment_method,
    if(json_type(e, 'items') = 'ARRAY', json_array_length(e, 'items'), NULL)::INT AS num_items,
    e IS NULL AS corrupto
FROM events
