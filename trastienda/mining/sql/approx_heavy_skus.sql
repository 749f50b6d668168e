SELECT
    id_producto,
    count(*) AS filas_estimadas,
    (sum(count(*)) OVER ())::BIGINT AS filas_totales,
    id_producto IN (SELECT id_sistema FROM producto_map WHERE sistema = 'pos' AND activo) AS mapeado
FROM ventas_pos
WHERE id_producto IS NOT NULL
GROUP BY id_producto
QUALIFY filas_estimadas > 0.002 * filas_totales
