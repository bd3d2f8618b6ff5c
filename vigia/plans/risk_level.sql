SELECT id_transaccion, monto, nivel_riesgo FROM ${labelled_transactions}
