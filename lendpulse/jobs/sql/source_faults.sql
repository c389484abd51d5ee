SELECT *
FROM (
    SELECT 'calls', 'missing_time', count(*) - count(call_at), count(*) FROM calls
    UNION ALL
    SELECT 'agent_stats', 'missing_time', count(*) - count(stat_at), count(*) FROM agent_stats
    UNION ALL
    SELECT 'borrowers', 'missing_time', count(*) - count(created_at), count(*) FROM borrowers
    UNION ALL
    SELECT 'loan_history', 'missing_time', count(*) - count(effective_at), count(*) FROM loan_history
    UNION ALL
    SELECT 'payments', 'missing_time', count(*) - count(effective_at), count(*) FROM payments
    UNION ALL
    SELECT 'calls', 'repeated_row', count(*) - count(DISTINCT calls), count(*) FROM calls
    UNION ALL
    SELECT 'agent_stats', 'repeated_row', count(*) - count(DISTINCT agent_stats), count(*) FROM agent_stats
    UNION ALL
    SELECT 'loan_history', 'repeated_row', count(*) - count(DISTINCT loan_history), count(*) FROM loan_history
    UNION ALL
    SELECT 'payments', 'repeated_row', count(*) - count(DISTINCT payments), count(*) FROM payments
    UNION ALL
    SELECT 'loans', 'unknown_parent', count(*) - count(borrowers.client_id), count(*)
    FROM loans LEFT JOIN borrowers ON loans.client_id = borrowers.client_id
    UNION ALL
    SELECT 'loan_history', 'unknown_parent', count(*) - count(loans.loan_id), count(*)
    FROM loan_history LEFT JOIN loans ON loan_history.loan_id = loans.loan_id
    UNION ALL
    SELECT 'payments', 'unknown_parent', count(*) - count(loans.loan_id), count(*)
    FROM payments LEFT JOIN loans ON payments.loan_id = loans.loan_id
    UNION ALL
    SELECT 'loans', 'blank_status', count(*) - count(nullif(trim(status, ' '), '')), count(*)
    FROM loans
    UNION ALL
    SELECT 'loan_history', 'blank_status', count(*) - count(nullif(trim(status, ' '), '')), count(*)
    FROM loan_history
    UNION ALL
    SELECT 'payments', 'blank_status', count(*) - count(nullif(trim(status, ' '), '')), count(*)
    FROM payments
) faults (relation, rule, failed_rows, total_rows)
