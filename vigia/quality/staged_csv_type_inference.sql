WITH names AS (
    SELECT generate_subscripts(header, 1)::INTEGER AS position, unnest(header) AS column_name
    FROM (
        SELECT [
            'id_transaccion', 'fecha', 'id_cliente', 'num_cuenta', 'monto', 'tipo', 'categoria',
            'comercio', 'canal', 'latitud', 'longitud', 'es_fraude_potencial'
        ] AS header
    )
),
classed AS (
    SELECT
        position,
        CASE
            WHEN v IS NULL THEN 'missing'
            WHEN regexp_full_match(v, ' *[+-]?\d+ *') AND try_cast(v AS BIGINT) IS NOT NULL
                THEN 'integer'
            WHEN regexp_full_match(v, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(v AS DOUBLE)) THEN 'decimal'
            WHEN lower(v) IN ('true', 'false') THEN 'boolean'
            ELSE 'text'
        END AS kind
    FROM (
        SELECT generate_subscripts(f, 1)::INTEGER AS position, unnest(f) AS v
        FROM ${staged_fields}
        WHERE well_formed
    )
)
SELECT
    position, column_name,
    count(*) FILTER (kind = 'missing') AS missing_values,
    count(*) FILTER (kind = 'integer') AS integer_values,
    count(*) FILTER (kind = 'decimal') AS decimal_values,
    count(*) FILTER (kind = 'boolean') AS boolean_values,
    count(*) FILTER (kind = 'text') AS text_values,
    CASE count(kind) - missing_values
        WHEN 0 THEN 'double'
        WHEN integer_values THEN 'bigint'
        WHEN integer_values + decimal_values THEN 'double'
        WHEN boolean_values THEN 'boolean'
        ELSE 'string'
    END AS inferred_type
FROM names
LEFT JOIN classed USING (position)
GROUP BY position, column_name
