WITH purchases AS (
    SELECT *, count(*) OVER (PARTITION BY id_cliente, id_tienda) AS in_store
    FROM ventas_consolidadas
), buying AS (
    SELECT
        id_cliente, count(*) AS sales, sum(total_venta) AS spend, max(fecha_venta) AS ultima_compra,
        first(id_tienda ORDER BY in_store DESC, id_tienda) AS tienda_habitual
    FROM purchases GROUP BY id_cliente
), browsing AS (
    SELECT user_id AS id_cliente, count(DISTINCT session_id) AS sessions, max(ts) AS ultima_visita
    FROM web_logs GROUP BY user_id
)
SELECT
    id_cliente,
    dim_cliente.id_cliente IS NOT NULL AS registrado,
    coalesce(segmento, 'sin_clasificar') AS segmento,
    coalesce(sales, 0) AS num_ventas,
    coalesce(spend, 0)::DECIMAL(20, 2) AS total,
    ultima_compra, tienda_habitual,
    coalesce(sessions, 0) AS sesiones_web,
    ultima_visita
FROM dim_cliente FULL JOIN buying USING (id_cliente) FULL JOIN browsing USING (id_cliente)
WHERE id_cliente IS NOT NULL
