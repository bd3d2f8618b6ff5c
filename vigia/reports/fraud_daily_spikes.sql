WITH days AS (
    SELECT canal, fecha::DATE AS fecha_dia, count(*) AS n, coalesce(fsum(monto), 0) AS amount
    FROM transacciones
    WHERE es_fraude_potencial AND fecha IS NOT NULL AND canal IS NOT NULL
    GROUP BY ALL
)
SELECT
    today.canal, today.fecha_dia,
    today.n AS total_fraudes,
    coalesce(sum(earlier.n), 0) / 28 AS baseline,
    today.amount AS monto_total
FROM days AS today
LEFT JOIN days AS earlier
    ON earlier.canal = today.canal AND today.fecha_dia - earlier.fecha_dia BETWEEN 1 AND 28
WHERE today.n >= 3 AND today.fecha_dia >= (SELECT min(fecha)::DATE + 28 FROM transacciones)
GROUP BY today.canal, today.fecha_dia, today.n, today.amount
HAVING today.n * 28 > 3 * coalesce(sum(earlier.n), 0)
