SELECT id_cliente, edad FROM ${select_rename}
