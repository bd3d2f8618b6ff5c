WITH cells AS (
    SELECT 'transacciones' AS tabla, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM transacciones)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'clientes', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM clientes)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'cuentas', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM cuentas)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
),
counted AS (SELECT tabla, column_name, v, count(*) AS n FROM cells GROUP BY ALL),
declared AS (
    SELECT DISTINCT table_name AS tabla, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name IN ('transacciones', 'clientes', 'cuentas')
)
SELECT
    tabla, column_name,
    coalesce(sum(n), 0)::BIGINT AS filas,
    coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_values,
    count(v) AS distinct_values,
    coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_value_rows,
    if(is_text, max(length(v)), NULL) AS max_length,
    if(is_text, coalesce(sum(n) FILTER (v IN ${missing_tokens}), 0), NULL)::BIGINT
        AS lost_in_staging
FROM declared
LEFT JOIN counted USING (tabla, column_name)
GROUP BY tabla, column_name, is_text
