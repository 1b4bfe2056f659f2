WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.vector, other.vector) AS score
    FROM usable asked JOIN usable other ON len(asked.vector) = len(other.vector) AND asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
