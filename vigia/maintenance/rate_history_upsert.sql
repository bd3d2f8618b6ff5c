WITH fresh AS (
    SELECT fecha, arg_max(rate, num_linea) AS rate
    FROM ${downloaded_quotes}
    WHERE rate > 0
    GROUP BY fecha
)
SELECT
    fecha,
    coalesce(fresh.rate, known.rate) AS tipo_cambio_mxn_usd,
    known.rate AS previous_rate,
    CASE
        WHEN known.rate IS NULL THEN 'inserted'
        WHEN known.rate <> fresh.rate THEN 'updated'
        ELSE 'kept'
    END AS outcome
FROM ${usable_rates} AS known
FULL JOIN fresh USING (fecha)
