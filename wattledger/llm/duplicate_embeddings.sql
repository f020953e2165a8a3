WITH RECURSIVE
usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b
    FROM usable AS x JOIN usable AS y ON x.vec_id <> y.vec_id
    WHERE CASE WHEN len(x.vector) = len(y.vector) THEN list_cosine_similarity(x.vector, y.vector) >= 0.9 END),
degrees AS (SELECT vec_id, count(b) AS n_links FROM embeddings LEFT JOIN links ON a = vec_id GROUP BY vec_id),
reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, b FROM reached JOIN links ON a = other)
SELECT vec_id, n_links, min(other) AS component_id, min(other) = vec_id AS kept
FROM degrees JOIN reached USING (vec_id)
GROUP BY vec_id, n_links
