WITH occurrences AS (
    SELECT source_file, row_no, encrypted_key, unnest(patients) AS patient,
           generate_subscripts(patients, 1)::INTEGER AS patient_no
    FROM patient_records
), latest AS (
    SELECT patient.patient_id, encrypted_key, patient.birth_year, patient.zip2_cd FROM occurrences
    QUALIFY row_number() OVER (
        PARTITION BY patient.patient_id ORDER BY source_file DESC, row_no DESC, patient_no DESC) = 1
), listed_ids AS (
    SELECT file_path, unnest(regexp_split_to_array(decode(file_bytes), '\r?\n')) AS patient_id
    FROM stored_files WHERE starts_with(file_path, 'groups/')
)
SELECT file_path, patient_id, count(*) AS listed, encrypted_key, birth_year, zip2_cd
FROM listed_ids JOIN latest USING (patient_id)
WHERE patient_id <> ''
GROUP BY ALL
