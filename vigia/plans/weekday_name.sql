SELECT id_transaccion, fecha, dayname(fecha) AS dia_semana FROM transacciones
