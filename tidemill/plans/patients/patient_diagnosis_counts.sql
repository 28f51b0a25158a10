WITH counts AS (
    SELECT entry.vocabulary_ref, entry.code, count(DISTINCT patient_id) AS patient_count,
           min(entry.first_date) AS first_date, max(entry.last_date) AS last_date
    FROM (SELECT patient.patient_id, unnest(patient.dx) AS entry
          FROM (SELECT unnest(patients) AS patient FROM patient_records))
    WHERE patient_id IS NOT NULL AND entry.vocabulary_ref IS NOT NULL AND entry.code IS NOT NULL
    GROUP BY ALL
)
SELECT counts.*, concept_id, long_description
FROM counts LEFT JOIN concepts ON vocabulary_id = vocabulary_ref AND concepts.code = counts.code
QUALIFY row_number() OVER (PARTITION BY vocabulary_ref, counts.code ORDER BY concept_row_id) = 1
