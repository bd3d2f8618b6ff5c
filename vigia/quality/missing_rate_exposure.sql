SELECT
    anio_mes,
    count(*) AS total_fraudes,
    coalesce(fsum(monto), 0) AS monto_total,
    count(*) FILTER (uncovered) AS uncovered_rows,
    coalesce(fsum(monto) FILTER (uncovered), 0) AS uncovered_amount,
    count(DISTINCT fecha_dia) FILTER (uncovered) AS uncovered_days,
    uncovered_rows / total_fraudes * 100 AS uncovered_pct
FROM (
    SELECT
        *,
        NOT EXISTS (FROM tipo_cambio AS r WHERE r.fecha = fecha_dia AND tipo_cambio_mxn_usd <> 0)
            AS uncovered
    FROM ${labelled_transactions}
    WHERE flagged
)
GROUP BY anio_mes
