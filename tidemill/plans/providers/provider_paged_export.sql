SELECT row_position, (row_position - 1) // 10 + 1 AS page_no, * EXCLUDE (row_position, leading_key)
FROM (SELECT row_number() OVER () AS row_position, *
      FROM (SELECT hcp_pl_id AS leading_key, * FROM provider_report ORDER BY ALL NULLS FIRST))
