WITH refreshed AS {{refresh_customers}}, batch AS (
    SELECT
        id_venta, id_cliente,
        if(id_cliente IS NULL, 'anonimo', coalesce(segmento, 'sin_clasificar')) AS segmento
    FROM {{conform_sales}} LEFT JOIN refreshed USING (id_cliente)
), written (tabla, grupo, amount) AS (
    SELECT 'ventas_consolidadas', coalesce(segmento, segmento_cliente), total_venta
    FROM {{pos_incremental_load}} LEFT JOIN batch USING (id_venta)
    UNION ALL
    SELECT 'dim_cliente', segmento, 0 FROM refreshed
    UNION ALL
    SELECT 'dim_cliente', 'sin_clasificar', 0
    FROM (SELECT id_cliente FROM batch EXCEPT SELECT id_cliente FROM refreshed)
    WHERE id_cliente IS NOT NULL
    UNION ALL
    SELECT 'dim_inventario', ubicacion, stock FROM {{merged_snapshots}}
    UNION ALL
    SELECT 'web_eventos', event_type, coalesce(total_amount, 0) FROM {{load_web_events}}
)
SELECT tabla, grupo, count(*) AS filas, sum(amount)::DECIMAL(20, 2) AS suma
FROM written
GROUP BY ALL
