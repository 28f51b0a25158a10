SELECT item_key, row_number() OVER (PARTITION BY item_key ORDER BY op_time, op_id) - 1 AS list_index,
       op_value AS element
FROM (SELECT DISTINCT * FROM store_ops)
WHERE store_name = 'lists' AND op = 'rpush' AND item_key IS NOT NULL AND op_value IS NOT NULL
