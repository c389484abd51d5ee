WITH counted (source, relation, column_name, counts) AS (
    SELECT 'call_center', 'calls', *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM calls) ON COLUMNS(*))
    UNION ALL
    SELECT 'call_center', 'agent_stats', *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM agent_stats) ON COLUMNS(*))
    UNION ALL
    SELECT 'lending', 'loans', *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM loans) ON COLUMNS(*))
    UNION ALL
    SELECT 'lending', 'loan_history', *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM loan_history) ON COLUMNS(*))
    UNION ALL
    SELECT 'lending', 'borrowers', *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM borrowers) ON COLUMNS(*))
    UNION ALL
    SELECT 'lending', 'payments', *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM payments) ON COLUMNS(*))
)
SELECT source, relation, column_name,
       counts[1] AS row_count, counts[1] - counts[2] AS null_count, counts[3] AS distinct_count
FROM counted
