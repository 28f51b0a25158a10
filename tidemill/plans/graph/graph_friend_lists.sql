WITH persons AS (SELECT * FROM graph_elements WHERE element_kind = 'node' AND element_label = 'Person'),
friendships AS (
    SELECT element_id, src_id, dst_id FROM graph_elements
    WHERE element_kind = 'edge' AND element_label = 'FRIEND'
      AND src_id IN (SELECT element_id FROM persons) AND dst_id IN (SELECT element_id FROM persons)
)
SELECT p.element_id AS person_id, p.node_name,
       coalesce((SELECT list({'friend_id': f.dst_id, 'friend_name': other.node_name} ORDER BY f.dst_id)
                 FROM friendships f JOIN persons other ON other.element_id = f.dst_id
                 WHERE f.src_id = p.element_id), []) AS friends,
       (SELECT count(*) FROM friendships f WHERE f.dst_id = p.element_id) AS incoming
FROM persons p
