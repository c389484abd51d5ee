WITH series AS (
    SELECT doc_id, screens.key AS screen, metrics.key AS metric,
           metrics.value -> '$.labels[*]' AS labels, metrics.value -> '$.datasets[*]' AS datasets
    FROM (${readable_documents}), json_each(doc) screens, json_each(screens.value) metrics
    WHERE screens.type = 'OBJECT' AND metrics.type = 'OBJECT'
), positions AS (
    SELECT *, unnest(generate_series(least(points, 1), points))::INTEGER AS ord
    FROM (SELECT *, greatest(len(labels), len(datasets)) AS points FROM series)
)
SELECT doc_id, screen, metric, ord,
       CASE WHEN json_type(labels[ord]) = 'VARCHAR' THEN labels[ord] ->> '$' END AS label,
       CASE WHEN json_type(datasets[ord]) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN datasets[ord]::DOUBLE END AS value
FROM positions
