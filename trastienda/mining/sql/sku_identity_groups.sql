WITH RECURSIVE links (a, b) AS (
    SELECT [sistema, id_sistema], ['unificado', sku_unificado] FROM producto_map WHERE activo
    UNION
    SELECT ['inventario', id_producto], ['pos', sku_sistema]
    FROM {{stock_entries}}
    WHERE status = 'success' AND id_producto IS NOT NULL AND sku_sistema IS NOT NULL
), steps AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reachable (code, other) AS (
    SELECT DISTINCT a, a FROM steps
    UNION
    SELECT code, b FROM reachable JOIN steps ON a = other
)
SELECT
    code[1] AS sistema, code[2] AS codigo,
    min(other[2]) FILTER (other[1] = 'unificado') AS sku_canonico,
    count(*) AS num_codigos,
    count(*) FILTER (other[1] = 'unificado') AS num_skus
FROM reachable
GROUP BY code
