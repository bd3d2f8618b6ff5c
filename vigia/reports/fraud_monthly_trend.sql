WITH alerts AS (
    SELECT canal, date_trunc('month', fecha) AS month, monto
    FROM transacciones
    WHERE es_fraude_potencial AND fecha IS NOT NULL AND canal IS NOT NULL
),
calendar AS (
    SELECT
        canal,
        unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM alerts))
            AS month
    FROM (SELECT DISTINCT canal FROM alerts)
),
months AS (
    SELECT canal, month, count(alerts.month) AS n, coalesce(fsum(monto), 0) AS amount
    FROM calendar
    LEFT JOIN alerts USING (canal, month)
    GROUP BY ALL
)
SELECT
    canal,
    strftime(month, '%Y-%m') AS anio_mes,
    n AS total_fraudes,
    amount AS monto_total,
    (n - lag(n, 1) OVER w) / nullif(lag(n, 1) OVER w, 0) * 100 AS month_change_pct,
    (n - lag(n, 12) OVER w) / nullif(lag(n, 12) OVER w, 0) * 100 AS year_change_pct,
    avg(n) OVER (w ROWS 2 PRECEDING) AS moving_mean,
    sum(amount) OVER (PARTITION BY canal, year(month) ORDER BY month) AS amount_year_to_date
FROM months
WINDOW w AS (PARTITION BY canal ORDER BY month)
