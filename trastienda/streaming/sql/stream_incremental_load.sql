WITH standing AS (
    SELECT * FROM {{valid_facts}} QUALIFY seq = min(seq) OVER (PARTITION BY id_venta, lote)
), versions AS (
    SELECT * FROM standing UNION ALL BY NAME SELECT * FROM ventas_consolidadas
)
SELECT
    id_venta, fecha_venta, id_tienda, id_cliente, id_producto,
    first_value(cantidad) OVER latest_first AS cantidad,
    precio_unitario,
    first_value(total_venta) OVER latest_first AS total_venta,
    first_value(segmento_cliente) OVER latest_first AS segmento_cliente,
    created_at
FROM versions
WINDOW latest_first AS (PARTITION BY id_venta ORDER BY lote DESC NULLS LAST)
QUALIFY row_number() OVER (PARTITION BY id_venta ORDER BY lote NULLS FIRST) = 1
