WITH counted AS (
    SELECT
        * EXCLUDE (fecha_registro, is_later),
        count(*) FILTER (NOT is_later) AS copies_before,
        count(*) FILTER (is_later) AS copies_after
    FROM (
        SELECT *, false AS is_later FROM transacciones
        UNION ALL
        SELECT *, true FROM ${transactions_merge_changes}
    )
    GROUP BY ALL
)
SELECT
    CASE
        WHEN id_transaccion IS NULL THEN if(copies_after > copies_before, 'I', 'D')
        WHEN sum(copies_before) OVER (PARTITION BY id_transaccion) = 0 THEN 'I'
        WHEN sum(copies_after) OVER (PARTITION BY id_transaccion) = 0 THEN 'D'
        ELSE 'U'
    END AS operacion,
    *
FROM counted
QUALIFY copies_before <> copies_after
