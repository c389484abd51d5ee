SELECT payment_id, paid.loan_id, entry_id, entries.status AS loan_status, outstanding_total
FROM (SELECT DISTINCT * FROM payments) paid
ASOF LEFT JOIN (${standing_entries}) entries
    ON paid.loan_id = entries.loan_id AND paid.effective_at > entries.effective_at
