WITH postings AS (
    SELECT DISTINCT id_transaccion, fecha, num_cuenta, comercio, monto
    FROM transacciones
    WHERE id_transaccion IS NOT NULL AND fecha IS NOT NULL
        AND num_cuenta IS NOT NULL AND comercio IS NOT NULL AND monto > 0
)
SELECT
    *,
    lag(id_transaccion) OVER w AS previous_id,
    (epoch_us(fecha) - epoch_us(lag(fecha) OVER w)) / 1e6 AS seconds
FROM postings
WINDOW w AS (PARTITION BY num_cuenta, comercio, monto ORDER BY fecha, id_transaccion)
QUALIFY previous_id <> id_transaccion AND seconds <= 120
