SELECT
    id_cliente, id_transaccion, fecha,
    lag(id_transaccion) OVER w AS previous_id,
    lag(fecha) OVER w AS previous_fecha,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(latitud - lag(latitud) OVER w) / 2) ** 2
        + cos(radians(latitud)) * cos(radians(lag(latitud) OVER w))
            * sin(radians(longitud - lag(longitud) OVER w) / 2) ** 2
    ))) AS km,
    (epoch_us(fecha) - epoch_us(lag(fecha) OVER w)) / 1e6 AS seconds
FROM transacciones
WHERE id_transaccion IS NOT NULL AND id_cliente IS NOT NULL AND fecha IS NOT NULL
    AND abs(latitud) <= 90 AND abs(longitud) <= 180 AND (latitud <> 0 OR longitud <> 0)
WINDOW w AS (PARTITION BY id_cliente ORDER BY fecha, id_transaccion, latitud, longitud)
QUALIFY km > 100 AND km > 900 * seconds / 3600
