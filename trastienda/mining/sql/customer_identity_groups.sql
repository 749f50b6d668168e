WITH RECURSIVE uses AS (
    SELECT DISTINCT id_cliente, lower(trim(email, ' ')) AS address
    FROM (SELECT * FROM dim_cliente UNION ALL BY NAME SELECT * FROM crm_clientes)
    WHERE id_cliente IS NOT NULL
), steps AS (
    SELECT DISTINCT one.id_cliente AS a, another.id_cliente AS b
    FROM uses one JOIN uses another USING (address)
    WHERE contains(address, '@')
), reachable (id_cliente, other) AS (
    SELECT DISTINCT id_cliente, id_cliente FROM uses
    UNION
    SELECT id_cliente, b FROM reachable JOIN steps ON a = other
)
SELECT id_cliente, min(other) AS id_maestro, count(*) AS num_cuentas
FROM reachable
GROUP BY id_cliente
