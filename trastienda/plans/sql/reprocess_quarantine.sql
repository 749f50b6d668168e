WITH waiting AS (
    SELECT id_error, if(json_valid(registro_json), registro_json, NULL) AS r
    FROM staging_errors
    WHERE fuente = 'pos_ventas' AND procesado IS NOT TRUE
), checked AS (
    SELECT
        id_error, sku_unificado,
        try_cast(r ->> '$.id_venta' AS BIGINT) AS id_venta,
        r ->> '$.created_at' AS created_at,
        try_cast(r ->> '$.cantidad' AS INT) AS cantidad,
        try_cast(r ->> '$.precio_unitario' AS DECIMAL(10, 2))::DECIMAL(20, 2) AS price,
        coalesce(
            strftime(try_cast(created_at AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = created_at
            AND created_at >= '0001' AND id_venta IS NOT NULL AND sku_unificado IS NOT NULL
            AND try_cast(r ->> '$.id_tienda' AS BIGINT) IN (SELECT id_tienda FROM dim_tienda)
            AND cantidad >= 0 AND price >= 0 AND cantidad * price < 100000000, false
        ) AS valid
    FROM waiting
    LEFT JOIN producto_map ON sistema = 'pos' AND activo AND id_sistema = (r ->> '$.id_producto')
)
SELECT
    id_error, id_venta,
    CASE
        WHEN NOT valid THEN 'invalida'
        WHEN id_venta IN (SELECT id_venta FROM ventas_consolidadas)
            OR id_error > min(id_error) OVER (PARTITION BY id_venta, valid) THEN 'existente'
        ELSE 'cargada'
    END AS resultado,
    if(valid, sku_unificado, NULL) AS sku_unificado,
    if(valid, cantidad * price, NULL)::DECIMAL(10, 2) AS total_venta,
    valid AS procesado
FROM checked
