WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * CAST(x AS DOUBLE))) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), components AS (
    SELECT vec_id, generate_subscripts(vector, 1) AS place, CAST(unnest(vector) AS BIGINT) AS value
    FROM vectors
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, CAST(sum(q.value * v.value) AS BIGINT) AS score
    FROM components AS q JOIN components AS v USING (place)
    WHERE q.vec_id % 50 = 0 AND v.vec_id != q.vec_id
    GROUP BY ALL
)
SELECT
    query_id,
    CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id,
    score
FROM scores
QUALIFY rank <= 5
