WITH entries AS (
    SELECT *
    FROM cuentas_cambios
    QUALIFY row_number() OVER (PARTITION BY num_cuenta, vigente_desde ORDER BY id_cambio DESC) = 1
)
SELECT id_transaccion, fecha, t.num_cuenta, monto, vigente_desde, estatus
FROM transacciones AS t
ASOF JOIN entries ON entries.num_cuenta = t.num_cuenta AND t.fecha >= vigente_desde
WHERE estatus IN ('Bloqueada', 'Cancelada')
