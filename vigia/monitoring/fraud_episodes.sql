WITH alerts AS (
    SELECT
        num_cuenta, fecha, monto, comercio,
        coalesce(fecha > lag(fecha) OVER w + INTERVAL 24 HOUR, true) AS opens
    FROM transacciones
    WHERE es_fraude_potencial AND num_cuenta IS NOT NULL AND fecha IS NOT NULL
    WINDOW w AS (PARTITION BY num_cuenta ORDER BY fecha)
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY num_cuenta ORDER BY fecha) AS episode
    FROM alerts
)
SELECT
    num_cuenta,
    min(fecha) AS started,
    max(fecha) AS ended,
    count(*) AS total_fraudes,
    coalesce(fsum(monto), 0) AS monto_total,
    count(DISTINCT comercio) AS merchants,
    CASE
        WHEN max(monto) > 5000 THEN 'Alto'
        WHEN max(monto) > 1000 THEN 'Medio'
        WHEN max(monto) > 0 THEN 'Bajo'
    END AS nivel_riesgo
FROM numbered
GROUP BY num_cuenta, episode
