SELECT
    grouping(anio_mes, categoria, canal, nivel_riesgo)::INTEGER AS rolled_up,
    anio_mes, categoria, canal, nivel_riesgo,
    count(*) AS total_transacciones,
    count(*) FILTER (flagged) AS total_fraudes,
    total_fraudes / total_transacciones * 100 AS tasa_fraude_pct,
    coalesce(fsum(monto) FILTER (flagged), 0) AS monto_total
FROM ${labelled_transactions}
GROUP BY CUBE (anio_mes, categoria, canal, nivel_riesgo)
HAVING count(*) > 0
