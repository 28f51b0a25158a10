WITH occurrences AS (
    SELECT source_file, row_no, encrypted_key, unnest(patients) AS patient,
           generate_subscripts(patients, 1)::INTEGER AS patient_no
    FROM patient_records
), claims AS (
    SELECT source_file, row_no, patient_no, 'dx' AS kind, unnest(patient.dx) AS entry,
           generate_subscripts(patient.dx, 1) AS entry_no
    FROM occurrences
    UNION ALL
    SELECT source_file, row_no, patient_no, 'px', unnest(patient.px), generate_subscripts(patient.px, 1)
    FROM occurrences
)
SELECT source_file, row_no, patient_no, coalesce(kind, 'none') AS kind, coalesce(entry_no, 0)::INTEGER AS entry_no,
       patient.patient_id, patient.birth_year, coalesce(array_to_string(patient.states, ','), '') AS states,
       entry.code, entry.vocabulary_ref, entry.first_date, entry.last_date, entry.claim_count
FROM occurrences
LEFT JOIN (SELECT * FROM claims WHERE entry IS NOT NULL) USING (source_file, row_no, patient_no)
WHERE patient IS NOT NULL
