SELECT id_transaccion, fecha, fecha_dia FROM ${labelled_transactions}
