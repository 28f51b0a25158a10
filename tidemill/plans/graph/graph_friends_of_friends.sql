WITH persons AS (SELECT * FROM graph_elements WHERE element_kind = 'node' AND element_label = 'Person'),
friendships AS (
    SELECT element_id, src_id, dst_id FROM graph_elements
    WHERE element_kind = 'edge' AND element_label = 'FRIEND'
      AND src_id IN (SELECT element_id FROM persons) AND dst_id IN (SELECT element_id FROM persons)
)
SELECT a.src_id AS person_id, b.dst_id AS reached_id, p.node_name AS reached_name, count(*) AS paths
FROM friendships a
JOIN friendships b ON a.dst_id = b.src_id AND a.element_id <> b.element_id
JOIN persons p ON p.element_id = b.dst_id
GROUP BY ALL
