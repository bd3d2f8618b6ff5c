WITH judged AS (
    SELECT monto, es_fraude_potencial AS flagged
    FROM transacciones
    WHERE monto > 0 AND es_fraude_potencial IS NOT NULL
),
thresholds AS (
    SELECT monto AS threshold FROM judged WHERE flagged
    UNION
    SELECT unnest([0, 1000, 5000])::DOUBLE
),
tested AS (
    SELECT threshold, count(monto) AS selected, count(*) FILTER (flagged) AS caught
    FROM thresholds
    LEFT JOIN judged ON monto > threshold
    GROUP BY threshold
)
SELECT
    *,
    caught / nullif(selected, 0) * 100 AS precision_pct,
    caught / (SELECT nullif(count(*), 0) FROM judged WHERE flagged) * 100 AS recall_pct,
    (selected - caught) / (SELECT nullif(count(*), 0) FROM judged WHERE NOT flagged) * 100
        AS false_alarm_pct
FROM tested
