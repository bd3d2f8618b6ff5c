SELECT
    anio_mes,
    count(*) AS total_transacciones,
    count(*) FILTER (delay IS NULL) AS delay_unknown,
    count(*) FILTER (delay < 0) AS delay_negative,
    count(*) FILTER (delay BETWEEN 0 AND 1) AS within_hour,
    count(*) FILTER (delay > 1 AND delay <= 72) AS within_3_days,
    count(*) FILTER (delay > 72) AS over_3_days,
    count(*) FILTER (missed) AS missed_frauds,
    coalesce(fsum(monto) FILTER (missed), 0) AS missed_amount
FROM (
    SELECT
        *,
        (epoch_us(fecha_registro) - epoch_us(fecha)) / 3.6e9 AS delay,
        flagged AND date_trunc('month', fecha_registro) > date_trunc('month', fecha) AS missed
    FROM ${labelled_transactions}
    WHERE fecha IS NOT NULL
)
GROUP BY anio_mes
