SELECT
    id_venta, lote, fecha_venta, created_at, id_tienda, id_cliente, id_producto,
    cantidad, total_venta, segmento_cliente
FROM {{valid_facts}} ANTI JOIN ventas_consolidadas USING (id_venta)
WHERE NOT pending AND created_at > TIMESTAMP '2025-01-12 10:00:00'
QUALIFY seq = min(seq) OVER (PARTITION BY id_venta)
