SELECT *, count(*) FILTER (likes) OVER (PARTITION BY drink_id) AS liked_by
FROM (SELECT p.element_id AS person_id, d.element_id AS drink_id, p.node_name AS person_name,
             d.node_name AS drink_name, count(*) AS edge_count, bool_or(e.element_label = 'LIKES') AS likes
      FROM graph_elements e
      JOIN (SELECT * FROM graph_elements WHERE element_kind = 'node' AND element_label = 'Person') p
        ON p.element_id = e.src_id
      JOIN (SELECT * FROM graph_elements WHERE element_kind = 'node' AND element_label = 'Drink') d
        ON d.element_id = e.dst_id
      WHERE e.element_kind = 'edge' AND p.age >= 18
      GROUP BY ALL)
