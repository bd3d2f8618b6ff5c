SELECT
    CASE
        WHEN fecha_registro < TIMESTAMP '2024-01-01' THEN 1
        WHEN fecha_registro < TIMESTAMP '2024-07-01' THEN 2
        ELSE 4
    END AS run,
    anio_mes,
    count(*) AS filas,
    count(*) FILTER (flagged) AS total_fraudes,
    coalesce(fsum(monto), 0) AS monto_control
FROM ${labelled_transactions}
GROUP BY run, anio_mes
