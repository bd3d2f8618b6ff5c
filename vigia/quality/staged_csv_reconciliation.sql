WITH judged AS (
    SELECT
        archivo,
        CASE
            WHEN id_transaccion IS NULL THEN 'without_id'
            WHEN NOT EXISTS (FROM transacciones AS t WHERE t.id_transaccion = s.id_transaccion)
                THEN 'unknown_id'
            WHEN EXISTS (
                FROM transacciones AS t
                WHERE t.id_transaccion = s.id_transaccion
                    AND t.monto IS NOT DISTINCT FROM s.monto
                    AND t.fecha::DATE IS NOT DISTINCT FROM s.fecha::DATE
            ) THEN 'matching'
            ELSE 'differing'
        END AS outcome
    FROM ${staged_csv_ingest} AS s
)
SELECT
    archivo, records,
    records - count(outcome) AS malformed,
    count(*) FILTER (outcome = 'without_id') AS without_id,
    count(*) FILTER (outcome = 'unknown_id') AS unknown_id,
    count(*) FILTER (outcome = 'matching') AS matching,
    count(*) FILTER (outcome = 'differing') AS differing
FROM (SELECT archivo, count(*) FILTER (num_linea <> 1) AS records FROM transacciones_csv GROUP BY 1)
LEFT JOIN judged USING (archivo)
GROUP BY archivo, records
