SELECT o_orderkey, o_totalprice,
       CASE WHEN c_custkey IS NOT NULL THEN {
           'c_custkey': c_custkey, 'c_name': c_name,
           'home': CASE WHEN n_nationkey IS NOT NULL THEN {'n_nationkey': n_nationkey, 'n_name': n_name} END
       } END AS owner
FROM orders
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN nation ON n_nationkey = c_nationkey
