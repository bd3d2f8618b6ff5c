WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT
    asked.vec_id AS query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, found.vec_id)::INTEGER AS rank,
    found.vec_id,
    score
FROM vectors AS asked
JOIN vectors AS found ON found.vec_id <> asked.vec_id,
LATERAL (SELECT list_inner_product(asked.vector, found.vector)::BIGINT AS score)
WHERE asked.vec_id % 100 = 0
QUALIFY rank <= 10
