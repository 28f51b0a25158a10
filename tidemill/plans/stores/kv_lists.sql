SELECT item_key, list(op_value ORDER BY op_time, op_id) AS elements, count(*) AS list_length,
       elements[2] AS second_element
FROM (SELECT DISTINCT * FROM store_ops)
WHERE store_name = 'lists' AND op = 'rpush' AND item_key IS NOT NULL AND op_value IS NOT NULL
GROUP BY item_key
