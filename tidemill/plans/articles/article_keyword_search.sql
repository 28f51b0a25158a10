WITH current_articles AS (
    SELECT * FROM articles WHERE ref_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ref_id ORDER BY insert_seq DESC) = 1
), matches AS (
    SELECT request_id, ref_id, len([term FOR term IN held IF list_contains(wanted, term)]) AS score
    FROM (SELECT request_id, regexp_extract_all(lower(query_text), '[\pL\pN_]{2,}') AS wanted FROM search_requests),
         (SELECT ref_id, regexp_extract_all(lower(concat_ws(' ', article_title, summary)), '[\pL\pN_]{2,}') AS held
          FROM current_articles)
    WHERE len(wanted) > 0 AND list_has_all(held, wanted)
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, ref_id)::INTEGER AS hit_rank,
       ref_id, score, count(*) OVER (PARTITION BY request_id) AS total_hits
FROM matches
QUALIFY hit_rank <= 3
