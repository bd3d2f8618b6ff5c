SELECT * FROM transacciones WHERE es_fraude_potencial
