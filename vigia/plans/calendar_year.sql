SELECT id_transaccion, fecha, year(fecha)::INTEGER AS anio FROM transacciones
