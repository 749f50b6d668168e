SELECT
    id_archivo, fuente,
    strlen(contenido) AS num_bytes,
    CASE
        WHEN body = '' THEN 'vacio'
        WHEN starts_with(body, 'id_venta,') THEN 'pos_ventas'
        WHEN starts_with(body, 'id_cliente,') THEN 'crm'
        WHEN contains(body, '"event_type"') THEN 'web_logs'
        WHEN contains(body, '"status"') THEN 'inventario'
        ELSE 'desconocido'
    END AS formato,
    formato NOT IN ('vacio', 'desconocido', fuente) AS mal_archivado,
    nullif(min(id_archivo) OVER (PARTITION BY contenido), id_archivo) AS copia_de
FROM (SELECT *, regexp_replace(contenido, '^\x{FEFF}', '') AS body FROM archivos_fuente)
