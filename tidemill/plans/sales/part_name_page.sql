SELECT p_partkey, p_name, count(*) OVER () AS total_matches
FROM part
WHERE p_name ILIKE '%Gear%'
ORDER BY p_partkey
LIMIT 2 OFFSET 2
