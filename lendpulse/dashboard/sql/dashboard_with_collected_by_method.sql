WITH slots (screen, metric) AS (
    VALUES ('screen4', 'collected_by_method')
), fresh AS (
    SELECT 'collected_by_method' AS metric, row_number() OVER (ORDER BY pay_method NULLS FIRST)::INTEGER AS ord,
           pay_method AS label, sum(amount) AS value
    FROM payments
    WHERE status = 'Checked' AND is_debit <> 0
      AND effective_at BETWEEN TIMESTAMP '2021-12-03' AND TIMESTAMP '2022-03-03 23:59:59'
    GROUP BY pay_method
)
${dashboard_after_replacing}
