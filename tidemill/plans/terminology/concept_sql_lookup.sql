SELECT concept_row_id, concept_id, code, vocabulary_id, long_description
FROM concepts
WHERE domain_id = 'Drug' AND standard_concept = 'S'
ORDER BY concept_row_id
LIMIT 100
