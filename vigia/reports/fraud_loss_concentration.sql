WITH losses AS (
    SELECT num_cuenta, sum(round_even(monto * 100, 0)::BIGINT) AS cents
    FROM transacciones
    WHERE es_fraude_potencial AND num_cuenta IS NOT NULL AND monto > 0
    GROUP BY num_cuenta
)
SELECT
    num_cuenta,
    cents / 100 AS monto_total,
    row_number() OVER w AS position,
    sum(cents) OVER w / sum(cents) OVER () * 100 AS cumulative_pct,
    ceil(10 * row_number() OVER w / count(*) OVER ())::INTEGER AS decile
FROM losses
WINDOW w AS (ORDER BY cents DESC, num_cuenta)
