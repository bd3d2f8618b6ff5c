SELECT id_transaccion, monto, coalesce(monto, 0) AS judged FROM transacciones
