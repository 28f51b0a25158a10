SELECT c_custkey, c_name,
       coalesce((SELECT list({'o_orderkey': o_orderkey, 'o_totalprice': o_totalprice} ORDER BY o_orderkey)
                 FROM orders WHERE o_custkey = c_custkey AND o_orderstatus = 'F'), []) AS matching_orders
FROM customer
