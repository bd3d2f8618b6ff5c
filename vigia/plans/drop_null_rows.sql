SELECT * FROM transacciones WHERE COLUMNS(*) IS NOT NULL
