SELECT DISTINCT * FROM provider_report
