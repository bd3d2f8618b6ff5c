SELECT id_transaccion, fecha, anio_mes FROM ${labelled_transactions}
