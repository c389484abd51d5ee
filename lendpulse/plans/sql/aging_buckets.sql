WITH balances AS (
    SELECT loan_id, last(outstanding_total ORDER BY effective_at) AS balance
    FROM (${standing_entries})
    WHERE effective_at < TIMESTAMP '2022-03-04'
    GROUP BY loan_id
), aged AS (
    SELECT DATE '2022-03-03' - collection_start_at::DATE AS age, balance FROM loans LEFT JOIN balances USING (loan_id)
)
SELECT ord, bucket, count(age) AS loans, coalesce(sum(balance), 0) AS balance
FROM (VALUES (1, '1-10', 1, 10), (2, '11-30', 11, 30), (3, '31-60', 31, 60), (4, '61-90', 61, 90),
             (5, 'over 90', 91, NULL)) buckets (ord, bucket, youngest, oldest)
LEFT JOIN aged ON age >= youngest AND (oldest IS NULL OR age <= oldest)
GROUP BY ALL
