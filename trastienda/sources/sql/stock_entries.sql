-- One row per entry of every inventory response.
SELECT id_respuesta, ts, status, posicion::INT AS posicion, entry.*
FROM (
    SELECT id_respuesta, ts, status, unnest(data) AS entry, generate_subscripts(data, 1) AS posicion
    FROM inventario_api
)
