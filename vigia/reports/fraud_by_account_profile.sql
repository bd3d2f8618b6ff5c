WITH listed AS (
    SELECT num_cuenta, tipo_cuenta, estatus, saldo
    FROM cuentas
    WHERE num_cuenta IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY num_cuenta
        ORDER BY saldo DESC NULLS LAST, tipo_cuenta DESC NULLS LAST, estatus DESC NULLS LAST
    ) = 1
),
activity AS (
    SELECT
        num_cuenta, tipo_cuenta, estatus, saldo,
        count(t.num_cuenta) AS transactions,
        count(*) FILTER (es_fraude_potencial) AS frauds,
        fsum(monto) FILTER (es_fraude_potencial) AS amount
    FROM listed
    LEFT JOIN transacciones AS t USING (num_cuenta)
    GROUP BY ALL
)
SELECT
    tipo_cuenta, estatus,
    count(*) AS accounts,
    sum(transactions)::BIGINT AS total_transacciones,
    sum(frauds)::BIGINT AS total_fraudes,
    total_fraudes / nullif(total_transacciones, 0) * 100 AS tasa_fraude_pct,
    coalesce(fsum(amount), 0) AS monto_total,
    count(*) FILTER (frauds > 0) AS accounts_affected,
    coalesce(fsum(saldo) FILTER (frauds > 0 AND saldo > 0), 0) AS balance_at_risk
FROM activity
GROUP BY tipo_cuenta, estatus
