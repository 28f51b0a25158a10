WITH wide_rows AS (
    SELECT 'provider_report' AS table_name, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS fields FROM provider_report
    UNION ALL SELECT 'concepts', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM concepts
    UNION ALL SELECT 'vehicle_positions', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM vehicle_positions
)
SELECT table_name, (len(fields) - list_count(fields))::INTEGER AS null_count, count(*) AS row_count,
       len(fields)::INTEGER AS field_count
FROM wide_rows
GROUP BY ALL
