WITH RECURSIVE dense AS (
    SELECT
        floor(latitud * 20)::INTEGER AS cell_y,
        floor(longitud * 20)::INTEGER AS cell_x,
        count(*) AS total_fraudes,
        coalesce(fsum(monto), 0) AS monto_total
    FROM transacciones
    WHERE es_fraude_potencial
        AND abs(latitud) <= 90 AND abs(longitud) <= 180 AND (latitud <> 0 OR longitud <> 0)
    GROUP BY cell_y, cell_x
    HAVING count(*) >= 3
),
reach AS (
    SELECT cell_y, cell_x, cell_y AS y, cell_x AS x, total_fraudes AS frauds FROM dense
    UNION
    SELECT reach.cell_y, reach.cell_x, dense.cell_y, dense.cell_x, dense.total_fraudes
    FROM reach
    JOIN dense ON abs(dense.cell_y - reach.y) <= 1 AND abs(dense.cell_x - reach.x) <= 1
)
SELECT
    cell_y, cell_x, total_fraudes, monto_total,
    first(y ORDER BY y, x) AS hotspot_y,
    first(x ORDER BY y, x) AS hotspot_x,
    count(*) AS hotspot_cells,
    sum(frauds)::BIGINT AS hotspot_frauds
FROM dense
JOIN reach USING (cell_y, cell_x)
GROUP BY cell_y, cell_x, total_fraudes, monto_total
