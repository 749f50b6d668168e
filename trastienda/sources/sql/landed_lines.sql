-- One row per line of every landed file.
SELECT id_archivo, fuente, unnest(lines) AS texto, generate_subscripts(lines, 1) AS linea
FROM (SELECT *, regexp_split_to_array(contenido, '\r?\n') AS lines FROM archivos_fuente)
