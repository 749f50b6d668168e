SELECT seq, cantidad, precio_unitario, try_cast(amount AS DECIMAL(10, 2)) AS total_venta
FROM {{checked_records}}
