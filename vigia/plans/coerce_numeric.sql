SELECT
    archivo, num_linea,
    texts[5] AS text,
    if(isfinite(try_cast(f[5] AS DOUBLE)), try_cast(f[5] AS DOUBLE), NULL) AS parsed
FROM ${staged_fields}
WHERE well_formed
