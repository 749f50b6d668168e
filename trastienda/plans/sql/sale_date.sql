SELECT seq, created_at, momento::DATE AS fecha_venta FROM {{checked_records}}
