SELECT extraidos, nuevo_watermark FROM {{pos_load_run_summary}}
