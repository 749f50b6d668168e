SELECT
    id_venta, segmento_cliente,
    if(s.id_cliente IS NULL, 'anonimo', coalesce(segmento, 'sin_clasificar')) AS segmento_vigente,
    fecha_actualizacion AS fecha_version,
    segmento_vigente IS NOT DISTINCT FROM segmento_cliente AS coincide
FROM ventas_consolidadas s
LEFT JOIN crm_clientes c ON c.id_cliente = s.id_cliente AND fecha_actualizacion <= fecha_venta
QUALIFY row_number() OVER (PARTITION BY id_venta ORDER BY fecha_actualizacion DESC, seq DESC) = 1
