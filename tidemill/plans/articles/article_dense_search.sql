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
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY round(cosine, 9) DESC, ref_id)::INTEGER AS hit_rank,
       ref_id, cosine AS score, article_title, summary, publication_year, publisher_name,
       coalesce(array_to_string(authors_list, ', '), '') AS authors,
       coalesce(array_to_string(mesh_terms, ', '), '') AS mesh,
       coalesce(CASE WHEN json_type(ids, '$.DOI') = 'VARCHAR' THEN ids ->> '$.DOI' END, 'N/A') AS doi,
       coalesce(CASE WHEN json_type(ids, '$.PMID') = 'VARCHAR' THEN ids ->> '$.PMID' END, 'N/A') AS pmid,
       coalesce(CASE WHEN json_type(ids, '$.PMCID') = 'VARCHAR' THEN ids ->> '$.PMCID' END, 'N/A') AS pmcid
FROM (SELECT *, CASE WHEN json_valid(identifiers_json) THEN identifiers_json END AS ids FROM pairs)
QUALIFY hit_rank <= 5
