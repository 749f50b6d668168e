SELECT * FROM (VALUES
    ('dim_tienda', 'table', (SELECT count(*) FROM dim_tienda)),
    ('dim_producto', 'table', (SELECT count(*) FROM dim_producto)),
    ('dim_cliente', 'table', (SELECT count(*) FROM dim_cliente)),
    ('producto_map', 'table', (SELECT count(*) FROM producto_map)),
    ('dim_fecha', 'table', 365),
    ('etl_watermarks', 'table', 4),
    ('ventas_consolidadas', 'table', 0),
    ('staging_errors', 'table', 0),
    ('dim_inventario', 'table', 0),
    ('v_ventas_detalle', 'view', 0),
    ('v_ventas_resumen_diario', 'view', 0)
) objects (objeto, tipo, filas)
