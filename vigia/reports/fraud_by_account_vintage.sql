WITH openings AS (
    SELECT
        num_cuenta,
        min(fecha_apertura) AS opened,
        strftime(opened, '%Y') || '-Q' || quarter(opened) AS cohort
    FROM cuentas
    WHERE num_cuenta IS NOT NULL AND fecha_apertura IS NOT NULL
    GROUP BY num_cuenta
),
alerted AS (
    SELECT
        cohort,
        ((year(min(fecha)) - year(opened)) * 4 + quarter(min(fecha)) - quarter(opened))::INTEGER
            AS quarters_open
    FROM openings
    JOIN transacciones USING (num_cuenta)
    WHERE es_fraude_potencial AND fecha >= opened
    GROUP BY num_cuenta, cohort, opened
),
counted AS (
    SELECT cohort, quarters_open, cohort_accounts, count(*) AS first_alerts
    FROM alerted
    JOIN (SELECT cohort, count(*) AS cohort_accounts FROM openings GROUP BY cohort) USING (cohort)
    GROUP BY ALL
)
SELECT
    *,
    sum(first_alerts) OVER (PARTITION BY cohort ORDER BY quarters_open) / cohort_accounts * 100
        AS cumulative_pct
FROM counted
