WITH sides AS (
    SELECT fecha, monto, true AS published FROM ${fraud_alerts}
    UNION ALL
    SELECT fecha, monto, false FROM ${transactions_deduplicate} WHERE es_fraude_potencial
)
SELECT
    coalesce(strftime(fecha, '%Y-%m'), 'NaT') AS anio_mes,
    count(*) FILTER (published) AS published_alerts,
    coalesce(fsum(monto) FILTER (published), 0) AS published_amount,
    count(*) FILTER (NOT published) AS true_alerts,
    coalesce(fsum(monto) FILTER (NOT published), 0) AS true_amount,
    (published_alerts - true_alerts) / nullif(true_alerts, 0) * 100 AS inflation_pct
FROM sides
GROUP BY anio_mes
