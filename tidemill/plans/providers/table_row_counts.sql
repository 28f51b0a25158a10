SELECT 'provider_report' AS table_name, count(*) AS row_count, count(hcp_overview_npi) AS filled_count, 50 AS field_count
FROM provider_report
UNION ALL SELECT 'concepts', count(*), count(standard_concept), 35 FROM concepts
UNION ALL SELECT 'vocabularies', count(*), count(vocabulary_ref), 7 FROM vocabularies
UNION ALL SELECT 'vehicle_positions', count(*), count(vehicle_id), 11 FROM vehicle_positions
