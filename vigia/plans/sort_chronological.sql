SELECT * FROM ${fraud_filter} ORDER BY fecha NULLS LAST, id_transaccion NULLS FIRST
