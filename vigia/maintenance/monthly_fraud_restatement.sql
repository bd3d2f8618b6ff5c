WITH sides AS (
    SELECT *, false AS corrected FROM transacciones
    UNION ALL
    SELECT *, true FROM ${transactions_merge_changes}
)
SELECT
    coalesce(strftime(fecha, '%Y-%m'), 'NaT') AS anio_mes,
    count(*) FILTER (NOT corrected) AS frauds_before,
    count(*) FILTER (corrected) AS frauds_after,
    coalesce(fsum(monto) FILTER (NOT corrected), 0) AS amount_before,
    coalesce(fsum(monto) FILTER (corrected), 0) AS amount_after,
    frauds_before <> frauds_after OR abs(amount_before - amount_after) > 0.005 AS restated
FROM sides
WHERE es_fraude_potencial
GROUP BY anio_mes
