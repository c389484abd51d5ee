WITH answered AS (
    SELECT DISTINCT call_id, call_at, peer_account AS agent, loan_id
    FROM (${numbered_calls})
    LEFT JOIN (SELECT loan_number, min(loan_id) AS loan_id FROM loans GROUP BY ALL) USING (loan_number)
    WHERE campaign = 'COLLECT->' AND disposition = 'ANSWERED' AND call_at IS NOT NULL
      AND peer_account NOT IN ('PowerDialer', 'Predictive')
), credited AS (
    SELECT call_id, payment_id, amount
    FROM (${debits}) JOIN answered USING (loan_id)
    WHERE status = 'Checked' AND call_at < effective_at AND effective_at <= call_at + INTERVAL 7 DAY
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY call_at DESC, call_id DESC) = 1
)
SELECT agent, count(DISTINCT answered.call_id) AS calls, count(DISTINCT credited.call_id) AS paid_calls,
       count(payment_id) AS payments, coalesce(sum(amount), 0) AS collected
FROM answered LEFT JOIN credited ON answered.call_id = credited.call_id
GROUP BY agent
