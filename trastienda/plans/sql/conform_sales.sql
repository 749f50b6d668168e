SELECT * EXCLUDE (seq, lote, pending)
FROM {{valid_facts}}
WHERE pending
QUALIFY seq = min(seq) OVER (PARTITION BY id_venta)
