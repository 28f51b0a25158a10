WITH current_articles AS (
    SELECT * FROM articles WHERE ref_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ref_id ORDER BY insert_seq DESC) = 1
), products AS (
    SELECT request_id, ref_id, sum(a.weight::DOUBLE * r.weight::DOUBLE) AS product,
           count(DISTINCT term_no) AS shared_terms
    FROM (SELECT ref_id, unnest(sparse_vector, recursive := true) FROM current_articles) a
    JOIN (SELECT request_id, unnest(sparse_vector, recursive := true) FROM search_requests) r USING (term_no)
    WHERE isfinite(a.weight) AND isfinite(r.weight)
    GROUP BY ALL
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY round(product, 9) DESC, ref_id)::INTEGER AS hit_rank,
       ref_id, product AS score, shared_terms
FROM products
QUALIFY hit_rank <= 5
