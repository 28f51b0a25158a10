SELECT start_url, row_number() OVER (PARTITION BY start_url ORDER BY url, page_id)::INTEGER AS page_no, page_id, url,
       count(*) OVER (PARTITION BY start_url) AS in_scope
FROM (SELECT *, nullif(regexp_extract(url, '^https?://[^/?#]*'), '') || '/en' AS start_url FROM pages)
WHERE starts_with(url, start_url || '/')
QUALIFY page_no <= 20
