SELECT c_custkey, c_name, count(DISTINCT o_orderkey) AS order_count, count(l_orderkey) AS line_count
FROM customer
LEFT JOIN orders ON o_custkey = c_custkey
LEFT JOIN lineitem ON l_orderkey = o_orderkey
GROUP BY ALL
