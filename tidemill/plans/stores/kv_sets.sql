SELECT item_key, list(DISTINCT op_value ORDER BY op_value) AS members, count(DISTINCT op_value) AS member_count
FROM store_ops
WHERE store_name = 'sets' AND op = 'sadd' AND item_key IS NOT NULL AND op_value IS NOT NULL
GROUP BY item_key
