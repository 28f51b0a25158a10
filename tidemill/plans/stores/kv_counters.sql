WITH applied AS (
    SELECT DISTINCT * FROM store_ops
    WHERE store_name = 'counters' AND item_key IS NOT NULL
      AND (op IN ('incr', 'decr') OR (op = 'set' AND regexp_full_match(op_value, '-?[0-9]{1,18}')))
), amounts AS (
    SELECT item_key, CASE op WHEN 'incr' THEN 1 WHEN 'decr' THEN -1 ELSE op_value::BIGINT END AS amount,
           count(*) FILTER (op = 'set') OVER (
               PARTITION BY item_key ORDER BY op_time, op_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
           ) AS later_sets
    FROM applied
)
SELECT item_key, (sum(amount) FILTER (later_sets = 0))::BIGINT AS counter_value, count(*) AS applied
FROM amounts
GROUP BY item_key
