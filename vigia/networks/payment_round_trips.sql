WITH moves AS ${applied_payments}
SELECT
    p.cuenta_origen AS account_a,
    q.cuenta_origen AS account_b,
    r.cuenta_origen AS account_c,
    count(DISTINCT p.fecha) AS starts,
    min(p.fecha) AS first_start,
    max(p.fecha) AS last_start
FROM moves AS p
JOIN moves AS q ON q.cuenta_origen = p.cuenta_destino AND q.fecha > p.fecha
JOIN moves AS r ON r.cuenta_origen = q.cuenta_destino AND r.fecha > q.fecha
WHERE r.cuenta_destino = p.cuenta_origen AND r.fecha <= p.fecha + INTERVAL 72 HOUR
GROUP BY account_a, account_b, account_c
