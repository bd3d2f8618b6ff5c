WITH week AS (
    SELECT dayname(moment) AS dia_semana, hour(moment)::INTEGER AS hora
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-08', INTERVAL 1 HOUR) AS hours (moment)
),
slots AS (
    SELECT
        dia_semana, hora,
        count(fecha) AS total_transacciones,
        count(*) FILTER (es_fraude_potencial) AS total_fraudes,
        total_fraudes / nullif(total_transacciones, 0) * 100 AS tasa_fraude_pct,
        coalesce(fsum(monto) FILTER (es_fraude_potencial), 0) AS monto_total
    FROM week
    LEFT JOIN transacciones ON dayname(fecha) = dia_semana AND hour(fecha) = hora
    GROUP BY dia_semana, hora
)
SELECT
    *,
    tasa_fraude_pct
        / (nullif(sum(total_fraudes) OVER (), 0) / sum(total_transacciones) OVER () * 100) AS lift
FROM slots
