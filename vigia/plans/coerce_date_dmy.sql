SELECT
    archivo, num_linea,
    texts[2] AS text,
    try_strptime(regexp_extract(text, '^\d\d?/\d\d?/\d{4}$'), '%d/%m/%Y')::DATE AS parsed
FROM ${staged_fields}
WHERE well_formed
