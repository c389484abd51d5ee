WITH remaining AS (${debits})
SELECT remaining.*
FROM remaining
JOIN (SELECT loan_id, min(effective_at) AS earliest FROM remaining GROUP BY loan_id) USING (loan_id)
WHERE effective_at > earliest
