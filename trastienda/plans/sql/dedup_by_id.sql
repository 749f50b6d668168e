SELECT * FROM ventas_pos WHERE seq IN (SELECT seq_cargada FROM {{pos_row_outcomes}})
