SELECT * EXCLUDE (leading_key)
FROM (SELECT hcp_pl_id AS leading_key, * FROM provider_report ORDER BY ALL NULLS FIRST LIMIT 10 OFFSET 10)
