WITH postings AS (
    SELECT id_transaccion, fecha, num_cuenta, monto, bool_or(es_fraude_potencial) AS flagged
    FROM transacciones
    WHERE id_transaccion IS NOT NULL AND fecha IS NOT NULL AND num_cuenta IS NOT NULL
        AND monto > 4000 AND monto <= 5000
    GROUP BY ALL
)
SELECT
    num_cuenta,
    fecha::DATE AS fecha_dia,
    count(*) AS pieces,
    fsum(monto) AS total_amount,
    min(fecha) AS first_at,
    max(fecha) AS last_at,
    count(*) FILTER (flagged) AS flagged_pieces
FROM postings
GROUP BY num_cuenta, fecha_dia
HAVING count(*) >= 3
