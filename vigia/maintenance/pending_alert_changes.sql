WITH sides AS (
    SELECT *, false AS corrected FROM transacciones
    UNION ALL
    SELECT *, true FROM ${transactions_merge_changes}
),
compared AS (
    SELECT
        id_transaccion,
        count(*) FILTER (NOT corrected) AS rows_before,
        count(*) FILTER (corrected) AS rows_after,
        coalesce(fsum(monto) FILTER (NOT corrected), 0) AS amount_before,
        coalesce(fsum(monto) FILTER (corrected), 0) AS amount_after,
        min(fecha) FILTER (NOT corrected) IS DISTINCT FROM min(fecha) FILTER (corrected) AS moved
    FROM sides
    WHERE es_fraude_potencial
    GROUP BY id_transaccion
)
SELECT
    id_transaccion, id_cambio,
    CASE WHEN rows_before = 0 THEN 'raised' WHEN rows_after = 0 THEN 'withdrawn' ELSE 'amended' END
        AS effect,
    amount_before, amount_after
FROM compared
JOIN (SELECT id_transaccion, max(id_cambio) AS id_cambio FROM transacciones_cambios GROUP BY 1)
    USING (id_transaccion)
WHERE rows_before <> rows_after OR abs(amount_before - amount_after) > 0.005 OR moved
