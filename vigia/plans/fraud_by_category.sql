SELECT
    categoria,
    count(id_transaccion) AS total_fraudes,
    coalesce(fsum(monto), 0) AS monto_total,
    favg(monto) AS monto_promedio
FROM ${fraud_alerts}
WHERE categoria IS NOT NULL
GROUP BY categoria
ORDER BY total_fraudes DESC, categoria
