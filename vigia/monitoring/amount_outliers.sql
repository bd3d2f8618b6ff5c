SELECT
    id_transaccion, id_cliente, fecha, monto, es_fraude_potencial,
    count(*) OVER history AS history_rows,
    avg(monto) OVER history AS history_mean,
    stddev_samp(monto) OVER history AS history_stddev,
    (monto - history_mean) / history_stddev AS z_score
FROM transacciones
WHERE id_cliente IS NOT NULL AND fecha IS NOT NULL AND monto > 0
WINDOW history AS (
    PARTITION BY id_cliente ORDER BY epoch_us(fecha)
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY history_rows >= 10 AND history_stddev >= 0.01 AND z_score > 3
