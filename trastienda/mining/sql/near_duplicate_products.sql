WITH names AS (
    SELECT sku_unificado AS sku, trim(regexp_replace(lower(nombre), ' +', ' ', 'g'), ' ') AS name
    FROM dim_producto
), trigrams AS (
    SELECT DISTINCT sku, substr(name, place, 3) AS trigram
    FROM (SELECT *, unnest(range(1, length(name) - 1)) AS place FROM names)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY sku) AS size FROM trigrams
)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) / (a.size + b.size - count(*)) AS similitud
FROM sized a JOIN sized b ON a.trigram = b.trigram AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
