WITH used AS (
    SELECT
        unnest(['clientes', 'cuentas', 'tipo_cambio']) AS dimension,
        unnest([id_cliente::VARCHAR, num_cuenta, fecha::DATE::VARCHAR]) AS key_value,
        es_fraude_potencial
    FROM transacciones
),
listed AS (
    SELECT 'clientes' AS dimension, id_cliente::VARCHAR AS key_value, count(*) AS n
    FROM clientes
    GROUP BY id_cliente
    UNION ALL
    SELECT 'cuentas', num_cuenta, count(*) FROM cuentas GROUP BY num_cuenta
    UNION ALL
    SELECT 'tipo_cambio', fecha::VARCHAR, count(tipo_cambio_mxn_usd)
    FROM tipo_cambio
    WHERE fecha IS NOT NULL
    GROUP BY fecha
)
SELECT
    used.dimension, used.key_value,
    coalesce(n, 0) AS dimension_rows,
    count(*) AS total_transacciones,
    count(*) FILTER (es_fraude_potencial) AS total_fraudes,
    count(*) * greatest(dimension_rows - 1, 0) AS extra_rows
FROM used
LEFT JOIN listed
    ON listed.dimension = used.dimension AND listed.key_value IS NOT DISTINCT FROM used.key_value
WHERE n IS DISTINCT FROM 1 OR used.key_value IS NULL
GROUP BY used.dimension, used.key_value, n
