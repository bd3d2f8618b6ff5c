WITH raised AS (
    SELECT id_transaccion, min(fecha) AS fecha
    FROM transacciones
    WHERE es_fraude_potencial AND id_transaccion IS NOT NULL AND fecha IS NOT NULL
    GROUP BY id_transaccion
),
delays AS (
    SELECT
        strftime(a.fecha, '%Y-%m') AS anio_mes,
        (epoch_us(min(n.fecha_envio)) - epoch_us(a.fecha)) / 1e6 AS seconds,
        bool_or(n.leida) AS was_read
    FROM raised AS a
    LEFT JOIN notificaciones AS n
        ON n.id_transaccion = a.id_transaccion AND n.fecha_envio >= a.fecha
    GROUP BY a.id_transaccion, a.fecha
)
SELECT
    anio_mes,
    count(*) AS alerts,
    count(seconds) AS notified,
    count(*) FILTER (seconds <= 3600) AS within_hour,
    count(*) FILTER (was_read) AS read_alerts,
    median(seconds) AS median_seconds,
    max(seconds) AS max_seconds
FROM delays
GROUP BY anio_mes
