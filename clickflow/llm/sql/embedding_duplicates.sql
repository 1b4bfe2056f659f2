WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT one.vec_id, other.vec_id AS other_id
    FROM usable one JOIN usable other ON one.label = other.label AND one.vec_id <> other.vec_id
    WHERE CASE WHEN len(one.vector) = len(other.vector) THEN list_cosine_similarity(one.vector, other.vector) END >= 0.93
), reached AS (
    SELECT vec_id, vec_id AS root FROM embeddings
    UNION
    SELECT other_id, root FROM reached JOIN links USING (vec_id) WHERE root < other_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(root) AS component_id, vec_id = min(root) AS kept
FROM reached
GROUP BY vec_id
