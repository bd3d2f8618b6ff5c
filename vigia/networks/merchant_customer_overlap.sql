WITH visits AS (
    SELECT comercio, id_cliente, count(*) OVER (PARTITION BY comercio) AS customers
    FROM transacciones
    WHERE comercio IS NOT NULL AND id_cliente IS NOT NULL
    GROUP BY comercio, id_cliente
    QUALIFY customers >= 5
)
SELECT
    a.comercio AS merchant_a,
    b.comercio AS merchant_b,
    count(*) AS shared_customers,
    count(*) / (a.customers + b.customers - count(*)) AS similarity
FROM visits AS a
JOIN visits AS b ON a.id_cliente = b.id_cliente AND a.comercio < b.comercio
GROUP BY a.comercio, b.comercio, a.customers, b.customers
HAVING similarity >= 0.4
