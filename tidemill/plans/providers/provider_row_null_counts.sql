SELECT *, ((50 - list_count(list_value(UNPACK(COLUMNS(*)::VARCHAR))))
           + coalesce(isnan(hcp_overview_latitude)::INTEGER, 0)
           + coalesce(isnan(hcp_overview_longitude)::INTEGER, 0))::INTEGER AS null_fields
FROM provider_report
