WITH lines AS {{till_lines}}
SELECT * EXCLUDE (linea, texto, sound) FROM lines WHERE sound
UNION ALL BY NAME
SELECT id_archivo, texto AS linea_corrupta FROM lines WHERE NOT sound
