WITH visits AS (
    SELECT
        comercio, num_cuenta, fecha,
        min(fecha) FILTER (es_fraude_potencial) OVER (PARTITION BY num_cuenta) AS alerted,
        fecha < alerted AND fecha >= alerted - INTERVAL 720 HOUR AS exposed
    FROM transacciones
    WHERE num_cuenta IS NOT NULL AND fecha IS NOT NULL
)
SELECT
    comercio,
    count(DISTINCT num_cuenta) FILTER (exposed) AS exposed_accounts,
    count(DISTINCT num_cuenta) AS all_accounts,
    exposed_accounts / all_accounts * 100 AS exposed_pct,
    min(fecha) FILTER (exposed) AS first_exposure,
    max(fecha) FILTER (exposed) AS last_exposure
FROM visits
WHERE comercio IS NOT NULL
GROUP BY comercio
HAVING exposed_accounts > 0
