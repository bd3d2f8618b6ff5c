WITH usual AS (
    SELECT id_cliente, canal AS usual_channel
    FROM transacciones
    WHERE canal IS NOT NULL
    GROUP BY id_cliente, canal
    QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY count(*) DESC, canal) = 1
)
SELECT
    c.id_cliente,
    count(t.id_cliente) AS total_transacciones,
    count(DISTINCT num_cuenta) AS accounts_used,
    count(DISTINCT comercio) AS merchants_used,
    coalesce(fsum(monto), 0) AS total_amount,
    usual_channel,
    count(*) FILTER (es_fraude_potencial) AS total_fraudes,
    coalesce(fsum(monto) FILTER (es_fraude_potencial), 0) AS monto_total,
    count(*) FILTER (es_fraude_potencial AND monto > 5000) AS high_risk_frauds,
    min(fecha) FILTER (es_fraude_potencial) AS first_fraud,
    max(fecha) FILTER (es_fraude_potencial) AS last_fraud,
    count(DISTINCT date_trunc('month', fecha)) FILTER (es_fraude_potencial) AS fraud_months
FROM (SELECT DISTINCT id_cliente FROM clientes WHERE id_cliente IS NOT NULL) AS c
LEFT JOIN transacciones AS t ON t.id_cliente = c.id_cliente
LEFT JOIN usual ON usual.id_cliente = c.id_cliente
GROUP BY c.id_cliente, usual_channel
