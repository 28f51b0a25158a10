SELECT * FROM provider_report
