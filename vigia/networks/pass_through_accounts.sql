WITH moves AS ${applied_payments},
receipts AS (
    SELECT
        cuenta_destino AS num_cuenta,
        fecha::DATE AS fecha_dia,
        sum(monto)::DECIMAL(24, 2) AS received,
        count(DISTINCT cuenta_origen) AS payers,
        min(fecha) AS first_receipt
    FROM moves
    GROUP BY num_cuenta, fecha_dia
)
SELECT
    num_cuenta, fecha_dia, received,
    sum(monto)::DECIMAL(24, 2) AS sent,
    payers,
    count(DISTINCT cuenta_destino) AS payees
FROM receipts
JOIN moves ON cuenta_origen = num_cuenta AND fecha::DATE = fecha_dia AND fecha >= first_receipt
GROUP BY num_cuenta, fecha_dia, received, payers
HAVING received >= 10000 AND sent BETWEEN 0.9 * received AND received
