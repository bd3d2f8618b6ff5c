SELECT
    flagged, canal, nivel_riesgo,
    row_number() OVER (stratum ORDER BY sha256('audit:' || id_transaccion))::INTEGER AS position,
    id_transaccion,
    count(*) OVER stratum AS stratum_size,
    stratum_size / least(stratum_size, 25) AS weight
FROM (
    SELECT DISTINCT flagged, canal, nivel_riesgo, id_transaccion
    FROM ${labelled_transactions}
    WHERE id_transaccion IS NOT NULL
)
WINDOW stratum AS (PARTITION BY flagged, canal, nivel_riesgo)
QUALIFY position <= 25
