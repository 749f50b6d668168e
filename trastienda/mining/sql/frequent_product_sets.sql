WITH RECURSIVE contents AS (
    SELECT DISTINCT
        dense_rank() OVER (ORDER BY id_cliente, id_tienda, created_at) AS basket,
        id_producto AS item
    FROM ventas_consolidadas
    WHERE id_cliente IS NOT NULL AND cantidad > 0
), shares AS (
    SELECT *, max(basket) OVER () AS baskets, count(*) OVER (PARTITION BY item) / baskets AS share
    FROM contents
), subsets AS (
    SELECT basket, baskets, [item] AS items, share AS by_chance FROM shares
    UNION ALL
    SELECT basket, baskets, list_append(items, item), by_chance * share
    FROM subsets JOIN shares USING (basket, baskets)
    WHERE item > items[-1] AND len(items) < 4
)
SELECT
    array_to_string(items, '|') AS productos, len(items)::INT AS tamano, count(*) AS cestas,
    cestas / baskets AS soporte, soporte / by_chance AS lift
FROM subsets
WHERE len(items) > 1
GROUP BY items, baskets, by_chance
HAVING cestas >= 3 AND cestas * 100000 >= baskets
