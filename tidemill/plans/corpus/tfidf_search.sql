WITH counts AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\pL\pN_]{2,}')) AS term FROM documents)
    GROUP BY ALL
), vocabulary AS (
    SELECT term, count(*) AS df, ln((1 + (SELECT count(*) FROM documents)) / (1 + count(*))) + 1 AS idf
    FROM counts GROUP BY term
), query_counts AS (
    SELECT item_id, term, count(*) AS tf
    FROM (SELECT item_id, unnest(regexp_extract_all(lower(text), '[\pL\pN_]{2,}')) AS term FROM benchmark)
    GROUP BY ALL
), scores AS (
    SELECT item_id, doc_id, sum(d.weight * q.weight) AS score
    FROM (SELECT doc_id, term, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY doc_id)) AS weight
          FROM counts JOIN vocabulary USING (term)) d
    JOIN (SELECT item_id, term, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY item_id)) AS weight
          FROM query_counts JOIN vocabulary USING (term)) q USING (term)
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY round(score, 9) DESC, doc_id)::INTEGER AS hit_rank,
       doc_id, score
FROM scores
QUALIFY hit_rank <= 5
