SELECT n_nationkey, count(c.c_custkey) > 0 AS has_match, count(c.c_custkey) AS match_count,
       min(c.c_custkey) AS c_custkey, first(c.c_name ORDER BY c.c_custkey) AS c_name
FROM nation
LEFT JOIN customer c ON c_nationkey = n_nationkey AND c_mktsegment = 'BUILDING' AND c_acctbal < 1000
GROUP BY n_nationkey
