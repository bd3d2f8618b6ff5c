WITH postings AS (
    SELECT DISTINCT id_transaccion, fecha, num_cuenta, monto
    FROM transacciones
    WHERE id_transaccion IS NOT NULL
)
SELECT charge.*, count(*) AS probes, min(probe.fecha) AS first_probe
FROM postings AS charge
JOIN postings AS probe
    ON probe.num_cuenta = charge.num_cuenta
    AND probe.fecha < charge.fecha
    AND probe.fecha >= charge.fecha - INTERVAL 1 HOUR
WHERE charge.monto > 5000 AND probe.monto > 0 AND probe.monto <= 50
GROUP BY ALL
HAVING count(*) >= 3
