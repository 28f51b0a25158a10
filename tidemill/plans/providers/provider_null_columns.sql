SELECT column_name, null_count, row_number() OVER (ORDER BY null_count DESC, column_name)::INTEGER AS null_rank
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM provider_report) ON COLUMNS(*)
      INTO NAME column_name VALUE null_count)
WHERE null_count > 0
