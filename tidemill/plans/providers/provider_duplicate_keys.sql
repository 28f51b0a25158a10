SELECT hcp_pl_id, row_count, distinct_rows, row_count - distinct_rows AS exact_copies
FROM (SELECT hcp_pl_id, count(*) AS row_count FROM provider_report GROUP BY 1)
JOIN (SELECT hcp_pl_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM provider_report) GROUP BY 1)
USING (hcp_pl_id)
WHERE row_count > 1
