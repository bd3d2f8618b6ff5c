WITH RECURSIVE contacts AS (
    SELECT id_cliente, regexp_replace(telefono, '[^0-9]', '', 'g') AS contact
    FROM datos_personales
    WHERE id_cliente IS NOT NULL AND length(contact) = 10
    UNION
    SELECT id_cliente, lower(trim(correo, ' '))
    FROM datos_personales
    WHERE id_cliente IS NOT NULL AND contains(correo, '@')
),
linking AS (SELECT * FROM contacts QUALIFY count(*) OVER (PARTITION BY contact) BETWEEN 2 AND 20),
links AS (
    SELECT x.id_cliente, y.id_cliente AS other FROM linking AS x JOIN linking AS y USING (contact)
),
reach AS (
    SELECT DISTINCT * FROM links
    UNION
    SELECT reach.id_cliente, links.other FROM reach JOIN links ON links.id_cliente = reach.other
),
frauds AS (
    SELECT id_cliente AS other, count(*) AS n
    FROM transacciones
    WHERE es_fraude_potencial
    GROUP BY id_cliente
)
SELECT
    id_cliente,
    min(other) AS ring_id,
    count(*) AS ring_size,
    coalesce(sum(n), 0)::BIGINT AS ring_frauds
FROM reach
LEFT JOIN frauds USING (other)
GROUP BY id_cliente
