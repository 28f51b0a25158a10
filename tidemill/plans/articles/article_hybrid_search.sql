WITH current_articles AS (
    SELECT * FROM articles WHERE ref_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ref_id ORDER BY insert_seq DESC) = 1
), usable_articles AS (
    SELECT * FROM current_articles
    WHERE len(dense_vector) = 1024 AND len([x FOR x IN dense_vector IF isfinite(x)]) = 1024
      AND len([x FOR x IN dense_vector IF x <> 0]) > 0
), usable_requests AS (
    SELECT * FROM search_requests
    WHERE len(dense_vector) = 1024 AND len([x FOR x IN dense_vector IF isfinite(x)]) = 1024
      AND len([x FOR x IN dense_vector IF x <> 0]) > 0
), pairs AS (
    SELECT r.request_id, r.min_year, r.publisher_name AS wanted_publisher, r.mesh_term, a.* EXCLUDE (dense_vector),
           list_cosine_similarity(a.dense_vector::DOUBLE[], r.dense_vector::DOUBLE[]) AS cosine
    FROM usable_requests r, usable_articles a
), products AS (
    SELECT request_id, ref_id, sum(a.weight::DOUBLE * r.weight::DOUBLE) AS product,
           count(DISTINCT term_no) AS shared_terms
    FROM (SELECT ref_id, unnest(sparse_vector, recursive := true) FROM current_articles) a
    JOIN (SELECT request_id, unnest(sparse_vector, recursive := true) FROM search_requests) r USING (term_no)
    WHERE isfinite(a.weight) AND isfinite(r.weight)
    GROUP BY ALL
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, ref_id)::INTEGER AS hit_rank,
       ref_id, score, dense_score, sparse_score
FROM (SELECT request_id, ref_id, cosine AS dense_score, coalesce(product, 0) AS sparse_score,
             dense_score + sparse_score AS score
      FROM pairs LEFT JOIN products USING (request_id, ref_id))
QUALIFY hit_rank <= 5
