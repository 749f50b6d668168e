SELECT *, (SELECT count(*) FROM {{pos_incremental_load}}) AS filas_ventas
FROM {{pos_load_run_summary}}
