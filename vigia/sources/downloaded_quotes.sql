-- Quotes are plain ASCII, so it does no harm that other bytes stay escaped in the text.
WITH body AS (
    SELECT num_linea, replace(contenido::VARCHAR, '\x22', '"') AS line
    FROM (FROM tipo_cambio_archivo ORDER BY num_linea OFFSET 18)
    WHERE octet_length(contenido) > 0
    ORDER BY num_linea
    OFFSET 1
),
fields AS (
    SELECT
        num_linea,
        trim(split_part(line, ',', 1), '"') AS day,
        trim(split_part(line, ',', 2), '"') AS number
    FROM body
    WHERE regexp_full_match(line, '("[^",]*"|[^",]*),("[^",]*"|[^",]*)')
)
SELECT num_linea, try_strptime(day, '%d/%m/%Y')::DATE AS fecha, try_cast(number AS DOUBLE) AS rate
FROM fields
WHERE regexp_full_match(day, '\d\d?/\d\d?/\d{4}') AND fecha IS NOT NULL
    AND regexp_full_match(number, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(rate)
