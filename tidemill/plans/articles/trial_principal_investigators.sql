WITH current_articles AS (
    SELECT * FROM articles WHERE ref_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ref_id ORDER BY insert_seq DESC) = 1
)
SELECT ref_id,
       [{'official_name': official.official_name, 'official_affiliation': official.official_affiliation}
        FOR official IN overall_officials IF official.official_role = 'PRINCIPAL_INVESTIGATOR'] AS investigators
FROM current_articles
WHERE overall_officials IS NOT NULL
