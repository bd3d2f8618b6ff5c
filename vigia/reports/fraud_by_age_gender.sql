WITH people AS (
    SELECT id_cliente, genero, floor((DATE '2025-01-01' - fecha_nacimiento) / 365) AS edad
    FROM clientes
    QUALIFY row_number() OVER (
        PARTITION BY id_cliente ORDER BY fecha_nacimiento DESC NULLS LAST, genero DESC NULLS LAST
    ) = 1
)
SELECT
    CASE
        WHEN edad BETWEEN 1 AND 29 THEN 'Joven (18-29)'
        WHEN edad BETWEEN 30 AND 59 THEN 'Adulto (30-59)'
        WHEN edad BETWEEN 60 AND 120 THEN 'Senior (60+)'
    END AS segmento_edad,
    genero,
    count(*) AS total_transacciones,
    count(*) FILTER (es_fraude_potencial) AS total_fraudes,
    total_fraudes / total_transacciones * 100 AS tasa_fraude_pct,
    coalesce(fsum(monto) FILTER (es_fraude_potencial), 0) AS monto_total,
    count(DISTINCT id_cliente) AS customers,
    count(DISTINCT id_cliente) FILTER (es_fraude_potencial) AS customers_affected
FROM transacciones
LEFT JOIN people USING (id_cliente)
GROUP BY segmento_edad, genero
