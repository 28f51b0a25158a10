WITH persons AS (SELECT * FROM graph_elements WHERE element_kind = 'node' AND element_label = 'Person'),
friendships AS (
    SELECT element_id, src_id, dst_id FROM graph_elements
    WHERE element_kind = 'edge' AND element_label = 'FRIEND'
      AND src_id IN (SELECT element_id FROM persons) AND dst_id IN (SELECT element_id FROM persons)
)
SELECT a.src_id AS person_id,
       row_number() OVER (PARTITION BY a.src_id ORDER BY count(DISTINCT a.dst_id) DESC, b.dst_id)::INTEGER
           AS suggestion_rank,
       b.dst_id AS candidate_id, count(DISTINCT a.dst_id) AS mutual_friends
FROM friendships a JOIN friendships b ON a.dst_id = b.src_id
WHERE a.src_id <> b.dst_id
  AND NOT EXISTS (SELECT 1 FROM friendships known WHERE known.src_id = a.src_id AND known.dst_id = b.dst_id)
GROUP BY a.src_id, b.dst_id
QUALIFY suggestion_rank <= 10
