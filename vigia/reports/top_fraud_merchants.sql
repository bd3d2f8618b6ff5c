WITH merchants AS (
    SELECT
        categoria,
        trim(regexp_replace(lower(comercio), '[ \t\r\n]+', ' ', 'g'), ' ') AS merchant,
        count(*) AS total_transacciones,
        count(*) FILTER (es_fraude_potencial) AS total_fraudes,
        coalesce(fsum(monto) FILTER (es_fraude_potencial), 0) AS monto_total
    FROM transacciones
    GROUP BY categoria, merchant
)
SELECT
    categoria,
    row_number() OVER (
        PARTITION BY categoria ORDER BY total_fraudes DESC, total_transacciones, merchant
    )::INTEGER AS position,
    merchant, total_transacciones, total_fraudes,
    total_fraudes / total_transacciones * 100 AS tasa_fraude_pct,
    monto_total
FROM merchants
WHERE categoria IS NOT NULL AND merchant NOT IN ('', 'n/a') AND total_fraudes > 0
QUALIFY position <= 10
