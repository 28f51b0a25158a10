SELECT *, '{"type":"add","id":' || facility_id || ',"fields":{"hcoplid":"' || facility_id
          || '","npis1":"' || npis || '"}}' AS document
FROM (SELECT facility_id, count(npi) AS npi_count, coalesce(string_agg(npi::VARCHAR, ' ' ORDER BY npi), '') AS npis
      FROM (SELECT DISTINCT hcp_overview_loc_pl_id AS facility_id, hcp_overview_npi AS npi FROM provider_report)
      WHERE facility_id IS NOT NULL
      GROUP BY facility_id)
