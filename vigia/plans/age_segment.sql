SELECT id_cliente, edad, segmento_edad FROM ${select_rename}
