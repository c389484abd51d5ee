WITH cases (metric, happened_at, hit) AS (
    SELECT 'newcustomers', created_at, true FROM borrowers
    UNION ALL
    SELECT 'returned_percent', effective_at, status <> 'Checked'
    FROM payments WHERE status IN ('Checked', 'Rejected', 'None')
    UNION ALL
    SELECT 'charged_off_percent', collection_start_at,
           status IN ('Returned Item', 'Returned Item Paid Off', 'Charged Off')
    FROM loans WHERE trim(status, ' ') <> ''
    UNION ALL
    SELECT 'fpd', first_debit_at, defaulted FROM (${first_debits})
    UNION ALL
    SELECT 'spd', min(effective_at), failed FROM (${debits_after_first}) GROUP BY loan_id, status, failed
    UNION ALL
    SELECT 'tpd', min(effective_at), failed FROM (${debits_after_second}) GROUP BY loan_id, status, failed
), wanted AS (
    SELECT as_of, unnest(['newcustomers', 'returned_percent', 'charged_off_percent', 'fpd', 'spd', 'tpd']) AS metric
    FROM (SELECT DATE '2022-02-02' + unnest(range(30))::INTEGER AS as_of)
)
SELECT as_of, wanted.metric,
       CASE WHEN wanted.metric LIKE '%percent' THEN 100 * count(*) FILTER (hit) // nullif(count(hit), 0)
            WHEN wanted.metric IN ('spd', 'tpd') THEN sum(hit::INTEGER)::BIGINT
            ELSE count(*) FILTER (hit) END AS value
FROM wanted
LEFT JOIN cases
    ON cases.metric = wanted.metric AND happened_at BETWEEN as_of - 90 AND as_of + TIME '23:59:59'
GROUP BY as_of, wanted.metric
