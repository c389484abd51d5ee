WITH times AS (
    SELECT loan_id, effective_at, bool_or(failed) AS bad, sum(amount) FILTER (failed) AS amount
    FROM (${debits})
    WHERE status IN ('Checked', 'Rejected', 'None')
    GROUP BY ALL
), runs AS (
    SELECT *, count(*) FILTER (NOT bad) OVER loan AS run, lead(effective_at) OVER loan AS next_at
    FROM times
    WINDOW loan AS (PARTITION BY loan_id ORDER BY effective_at)
)
SELECT loan_id, min(effective_at) AS started_at, max(effective_at) AS ended_at, count(*) AS attempts,
       coalesce(sum(amount), 0) AS returned_amount, last(next_at ORDER BY effective_at) AS cured_at
FROM runs
WHERE bad
GROUP BY loan_id, run
