SELECT CASE WHEN grouping(label) = 1 THEN 'all' ELSE 'label' END AS scope, label,
       count(value) AS value_count, sum(value::DOUBLE + place - 1) AS total
FROM (SELECT label, unnest(embedding) AS value, generate_subscripts(embedding, 1) AS place FROM embeddings)
GROUP BY ROLLUP (label)
