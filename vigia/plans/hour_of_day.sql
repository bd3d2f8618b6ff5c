SELECT id_transaccion, fecha, hour(fecha)::INTEGER AS hora FROM transacciones
