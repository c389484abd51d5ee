WITH named AS (
    SELECT *, trim(store_name, ' ') AS store FROM loans WHERE trim(store_name, ' ') <> ''
), points (store, metric, place, label, value) AS (
    SELECT store, 'production', strftime(originated_at, '%d'), strftime(originated_at, '%B %-d'), count(*)
    FROM named
    WHERE originated_at BETWEEN TIMESTAMP '2022-02-24' AND TIMESTAMP '2022-03-03 23:59:59'
    GROUP BY ALL
    UNION ALL
    SELECT store, 'number_of_loans_outstanding', effective_at::DATE::VARCHAR, effective_at::DATE::VARCHAR, count(*)
    FROM named
    WHERE effective_at BETWEEN TIMESTAMP '2022-02-24' AND TIMESTAMP '2022-03-03 23:59:00'
      AND status IN (${outstanding_statuses})
    GROUP BY ALL
), slots AS (
    SELECT store, unnest(['screen2', 'screen4']) AS screen,
           unnest(['production', 'number_of_loans_outstanding']) AS metric
    FROM (SELECT DISTINCT store FROM named)
)
SELECT store, screen, metric,
       coalesce(list(label ORDER BY place) FILTER (place IS NOT NULL), []) AS labels,
       coalesce(list(value ORDER BY place) FILTER (place IS NOT NULL), []) AS datasets
FROM slots LEFT JOIN points USING (store, metric)
GROUP BY ALL
