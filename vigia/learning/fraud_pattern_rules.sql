WITH described AS (
    SELECT canal, categoria, tipo, hour(fecha) <= 5 AS night, nivel_riesgo, flagged
    FROM ${labelled_transactions}
),
counted AS (
    SELECT
        canal, categoria, tipo, night, nivel_riesgo,
        count(*) AS total_transacciones,
        count(*) FILTER (flagged) AS total_fraudes,
        (SELECT count(*) FROM described) AS all_rows,
        (SELECT count(*) FROM described WHERE flagged) AS all_frauds
    FROM described
    GROUP BY CUBE (canal, categoria, tipo, night, nivel_riesgo)
    HAVING grouping(canal, categoria, tipo, night, nivel_riesgo) < 31
        AND (canal IS NOT NULL OR grouping(canal) = 1)
        AND (categoria IS NOT NULL OR grouping(categoria) = 1)
        AND (tipo IS NOT NULL OR grouping(tipo) = 1)
        AND (night IS NOT NULL OR grouping(night) = 1)
        AND (nivel_riesgo IS NOT NULL OR grouping(nivel_riesgo) = 1)
)
SELECT
    * EXCLUDE (all_rows, all_frauds),
    total_fraudes / total_transacciones / (all_frauds / all_rows) AS lift
FROM counted
WHERE total_fraudes >= 5
    AND total_fraudes * 100 >= all_frauds
    AND total_fraudes::HUGEINT * all_rows >= 2 * all_frauds::HUGEINT * total_transacciones
