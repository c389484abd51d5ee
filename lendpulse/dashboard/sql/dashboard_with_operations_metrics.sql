WITH slots (screen, metric) AS (
    VALUES ('screen1', 'late_calls_percent'), ('screen4', 'late_payments_percent'), ('screen2', 'approved_percent')
), cases AS (
    SELECT metric, happened_at::DATE::VARCHAR AS label, recorded_at > happened_at + INTERVAL 1 DAY AS counts
    FROM (
        SELECT 'late_calls_percent' AS metric, call_at AS happened_at, recorded_at FROM calls
        UNION ALL SELECT 'late_payments_percent', effective_at, recorded_at FROM payments
    )
    WHERE happened_at BETWEEN TIMESTAMP '2022-02-24' AND TIMESTAMP '2022-03-03 23:59:59'
    UNION ALL
    SELECT 'approved_percent', trim(store_name, ' '), originated_at <= TIMESTAMP '2022-03-03 23:59:59'
    FROM loans
    WHERE applied_at BETWEEN TIMESTAMP '2022-02-01' AND TIMESTAMP '2022-03-03 23:59:59'
), fresh AS (
    SELECT metric, (row_number() OVER (PARTITION BY metric ORDER BY label NULLS FIRST))::INTEGER AS ord, label,
           100 * count(*) FILTER (counts) / count(*) AS value
    FROM cases
    GROUP BY metric, label
)
${dashboard_after_replacing}
