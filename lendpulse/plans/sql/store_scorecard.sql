WITH per_loan AS (
    SELECT loan_id, count(*) AS debits, count(*) FILTER (status IN ('Rejected', 'None')) AS returned,
           bool_or(failed AND is_first) AS defaulted
    FROM (SELECT *, effective_at = min(effective_at) OVER (PARTITION BY loan_id) AS is_first FROM (${debits}))
    GROUP BY loan_id
), originated AS (
    SELECT *, coalesce(trim(store_name, ' '), '') AS store, date_trunc('month', originated_at)::DATE AS month
    FROM loans
    WHERE originated_at IS NOT NULL
)
SELECT CASE grouping(store, month) WHEN 0 THEN 'month' WHEN 1 THEN 'store' ELSE 'all' END AS level,
       store, month, count(*) AS loans, coalesce(sum(amount), 0) AS amount,
       coalesce(sum(debits), 0)::BIGINT AS debits, coalesce(sum(returned), 0)::BIGINT AS returned_debits,
       count(*) FILTER (defaulted) AS first_defaults
FROM originated LEFT JOIN per_loan USING (loan_id)
GROUP BY ROLLUP (store, month)
