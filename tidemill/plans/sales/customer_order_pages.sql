SELECT o_custkey, page_no,
       list({'o_orderkey': o_orderkey, 'o_totalprice': o_totalprice} ORDER BY o_orderkey) AS page_orders
FROM (SELECT *, (row_number() OVER (PARTITION BY o_custkey ORDER BY o_orderkey) - 1) // 10 + 1 AS page_no
      FROM orders WHERE o_custkey IS NOT NULL)
GROUP BY o_custkey, page_no
