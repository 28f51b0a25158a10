SELECT 1 AS request_no, hcp_pl_id, hcp_overview_last, hcp_overview_state, hcp_email_email
FROM provider_report WHERE hcp_email_is_preferred AND hcp_overview_profession IN ('Nurse', 'Dentist')
UNION ALL
SELECT 2, hcp_pl_id, hcp_overview_last, hcp_overview_state, hcp_email_email
FROM provider_report WHERE hcp_overview_years_in_practice = 0 AND hcp_overview_status = 'Active'
