SELECT * EXCLUDE (canal_venta, fuente, dedup_hash) FROM {{pos_incremental_load}}
