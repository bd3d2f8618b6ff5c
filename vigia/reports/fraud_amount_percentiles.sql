SELECT
    canal, flagged,
    count(*) AS filas,
    quantile_cont(monto, 0.25) AS p25,
    quantile_cont(monto, 0.50) AS p50,
    quantile_cont(monto, 0.75) AS p75,
    quantile_cont(monto, 0.95) AS p95,
    quantile_cont(monto, 0.99) AS p99,
    max(monto) AS max_amount
FROM ${labelled_transactions}
WHERE monto IS NOT NULL
GROUP BY canal, flagged
