WITH concept_groups AS (SELECT * FROM graph_elements WHERE element_kind = 'node' AND element_label = 'ConceptGroup'),
concept_nodes AS (SELECT * FROM graph_elements WHERE element_kind = 'node' AND element_label = 'Concept'),
memberships AS (
    SELECT element_id, src_id, dst_id FROM graph_elements
    WHERE element_kind = 'edge' AND element_label = 'CONTAINS'
      AND src_id IN (SELECT element_id FROM concept_groups) AND dst_id IN (SELECT element_id FROM concept_nodes)
), associations AS (
    SELECT element_id, src_id, dst_id FROM graph_elements
    WHERE element_kind = 'edge' AND element_label = 'ASSOCIATED_WITH'
      AND src_id IN (SELECT element_id FROM concept_groups) AND dst_id IN (SELECT element_id FROM concept_groups)
)
SELECT g.element_id AS group_id, g.node_name AS group_name,
       coalesce((SELECT list_sort(list(DISTINCT {'id': n.element_id, 'node_name': n.node_name}))
                 FROM memberships e JOIN concept_nodes n ON n.element_id = e.dst_id
                 WHERE e.src_id = g.element_id), []) AS members,
       coalesce((SELECT list_sort(list(DISTINCT {'id': n.element_id, 'node_name': n.node_name}))
                 FROM associations e JOIN concept_groups n ON n.element_id = e.dst_id
                 WHERE e.src_id = g.element_id AND e.src_id <> e.dst_id), []) AS associated
FROM concept_groups g
