SELECT t.*, a.tipo_cuenta, a.saldo, a.estatus
FROM transacciones AS t
LEFT JOIN cuentas AS a ON t.num_cuenta IS NOT DISTINCT FROM a.num_cuenta
