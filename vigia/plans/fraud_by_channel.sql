WITH alerts AS ${fraud_alerts}
SELECT
    canal,
    count(id_transaccion) AS total_fraudes,
    coalesce(fsum(monto), 0) AS monto_total,
    round_even(total_fraudes / (SELECT count(*) FROM alerts) * 100 * 100, 0) / 100 AS porcentaje
FROM alerts
WHERE canal IS NOT NULL
GROUP BY canal
ORDER BY total_fraudes DESC, canal
