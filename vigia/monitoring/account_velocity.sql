SELECT
    id_transaccion, num_cuenta, fecha, monto,
    count(*) OVER (w RANGE 3599999999 PRECEDING) AS count_1h,
    count(*) OVER (w RANGE 86399999999 PRECEDING) AS count_24h,
    coalesce(fsum(monto) OVER (w RANGE 86399999999 PRECEDING), 0) AS amount_24h,
    (epoch_us(fecha)
        - max(epoch_us(fecha)) OVER (w RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) / 1e6
        AS seconds_since_previous
FROM transacciones
WHERE num_cuenta IS NOT NULL AND fecha IS NOT NULL
WINDOW w AS (PARTITION BY num_cuenta ORDER BY epoch_us(fecha))
