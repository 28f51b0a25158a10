SELECT hcp_pl_id, count(*) AS incomplete_rows FROM provider_report WHERE hcp_overview_npi IS NULL GROUP BY hcp_pl_id
