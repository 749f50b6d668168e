SELECT * FROM {{product_revenue}}
ORDER BY ingresos DESC, nombre, categoria NULLS LAST
LIMIT 10
