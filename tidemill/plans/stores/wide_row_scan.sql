WITH writes AS (
    SELECT DISTINCT * FROM store_ops
    WHERE store_name = 'cells' AND starts_with(item_key, 'row')
      AND (op = 'delete' OR (op = 'put' AND field_name IS NOT NULL AND op_value IS NOT NULL))
)
SELECT item_key, list({'field_name': field_name, 'cell_value': op_value} ORDER BY field_name) AS cells
FROM writes
WHERE op = 'put' AND NOT EXISTS (
    SELECT 1 FROM writes later
    WHERE later.item_key = writes.item_key AND (later.op_time, later.op_id) > (writes.op_time, writes.op_id)
      AND (later.op = 'delete' OR later.field_name = writes.field_name))
GROUP BY item_key
