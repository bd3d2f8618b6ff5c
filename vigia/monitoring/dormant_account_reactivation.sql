SELECT
    num_cuenta, fecha_dia,
    lag(fecha_dia) OVER (PARTITION BY num_cuenta ORDER BY fecha_dia) AS previous_day,
    (fecha_dia - previous_day)::INTEGER AS idle_days,
    count(*) AS total_transacciones,
    coalesce(fsum(monto), 0) AS total_amount,
    count(*) FILTER (flagged) AS total_fraudes
FROM ${labelled_transactions}
WHERE num_cuenta IS NOT NULL AND fecha IS NOT NULL
GROUP BY num_cuenta, fecha_dia
QUALIFY idle_days >= 180 AND max(monto) > 5000
