WITH counts AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\pL\pN_]{2,}')) AS term FROM documents)
    GROUP BY ALL
), vocabulary AS (
    SELECT term, count(*) AS df, ln((1 + (SELECT count(*) FROM documents)) / (1 + count(*))) + 1 AS idf
    FROM counts GROUP BY term
)
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, df, idf FROM vocabulary
