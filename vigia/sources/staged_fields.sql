-- Each staged record with its unquoted fields `f`, in which missing values are null.
WITH split AS (
    SELECT
        archivo, num_linea,
        regexp_full_match(linea || ',', '(("([^"]|"")*"|[^,"]*),){12}') AS well_formed,
        [
            if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(linea || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
        ] AS texts,
        (SELECT list(token) FROM ${missing_tokens}) AS tokens
    FROM transacciones_csv
    WHERE num_linea <> 1
)
SELECT
    archivo, num_linea, well_formed, texts,
    [if(list_contains(tokens, value), NULL, value) FOR value IN texts] AS f
FROM split
