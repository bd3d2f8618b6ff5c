SELECT archivo, num_linea, texts[2] AS text, try_cast(f[2] AS TIMESTAMP) AS parsed
FROM ${staged_fields}
WHERE well_formed
