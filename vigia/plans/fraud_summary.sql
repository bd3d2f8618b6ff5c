SELECT
    count(*) AS total_transacciones,
    count(*) FILTER (es_fraude_potencial) AS total_fraudes,
    printf('%.4f', total_fraudes / nullif(total_transacciones, 0) * 100)::DOUBLE AS tasa_fraude_pct,
    round_even(coalesce(fsum(monto) FILTER (es_fraude_potencial), 0) * 100, 0) / 100
        AS monto_total_fraude,
    round_even(coalesce(fsum(monto_usd) FILTER (es_fraude_potencial), 0) * 100, 0) / 100
        AS monto_total_fraude_usd,
    round_even(favg(monto) FILTER (es_fraude_potencial) * 100, 0) / 100 AS monto_promedio_fraude,
    round_even(max(monto) FILTER (es_fraude_potencial) * 100, 0) / 100 AS monto_maximo_fraude
FROM ${enriched_transactions}
