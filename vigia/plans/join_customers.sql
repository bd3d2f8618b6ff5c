SELECT t.*, c.* EXCLUDE (id_cliente)
FROM transacciones AS t
LEFT JOIN ${select_rename} AS c ON t.id_cliente IS NOT DISTINCT FROM c.id_cliente
