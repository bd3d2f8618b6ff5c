SELECT anio_mes, count(id_transaccion) AS total_fraudes, coalesce(fsum(monto), 0) AS monto_total
FROM ${fraud_alerts}
GROUP BY anio_mes
ORDER BY anio_mes
