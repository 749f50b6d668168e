SELECT
    id_venta,
    (total_venta - cantidad * precio_unitario::DECIMAL(20, 2))::DECIMAL(22, 2) AS diferencia,
    fresh.dedup_hash AS hash_esperado,
    CASE
        WHEN s.dedup_hash IS NULL THEN 'ausente'
        WHEN s.dedup_hash = hash_esperado THEN 'vigente'
        ELSE 'obsoleto'
    END AS estado_hash
FROM ventas_consolidadas s JOIN {{dedup_hash}} fresh USING (id_venta)
WHERE diferencia <> 0 OR estado_hash <> 'vigente'
