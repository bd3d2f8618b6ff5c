WITH RECURSIVE moves AS ${applied_payments},
blocked AS (SELECT num_cuenta FROM cuentas WHERE estatus = 'Bloqueada'),
arrivals AS (
    SELECT cuenta_destino AS num_cuenta, fecha, 1 AS hop
    FROM moves
    SEMI JOIN blocked ON blocked.num_cuenta = cuenta_origen
    UNION
    SELECT moves.cuenta_destino, moves.fecha, hop + 1
    FROM arrivals
    JOIN moves ON moves.cuenta_origen = arrivals.num_cuenta AND moves.fecha > arrivals.fecha
    WHERE hop < 5
)
SELECT num_cuenta, min(hop) AS hops, min(fecha) AS first_reached
FROM arrivals
ANTI JOIN blocked USING (num_cuenta)
GROUP BY num_cuenta
