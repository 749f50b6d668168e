SELECT * FROM ventas_pos WHERE seq IN (SELECT seq FROM {{checked_records}} WHERE pending)
