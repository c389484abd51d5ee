WITH moves AS (
    SELECT month, loan_id,
           last(status ORDER BY effective_at) FILTER (effective_at < month) AS from_status,
           last(outstanding_total ORDER BY effective_at) FILTER (effective_at < month) AS opening_total,
           last(status ORDER BY effective_at) AS to_status
    FROM (${last_three_months})
    JOIN (${standing_entries}) ON effective_at < month + INTERVAL 1 MONTH
    GROUP BY month, loan_id
)
SELECT month, from_status, to_status, count(*) AS loans, coalesce(sum(opening_total), 0) AS opening_total,
       count(*) / sum(count(*)) OVER (PARTITION BY month, from_status) AS share
FROM moves
WHERE from_status IS NOT NULL AND to_status IS NOT NULL
GROUP BY month, from_status, to_status
