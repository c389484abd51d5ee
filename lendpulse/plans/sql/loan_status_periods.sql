WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY effective_at)
                  - row_number() OVER (PARTITION BY loan_id, status ORDER BY effective_at) AS run
    FROM (${standing_entries})
)
SELECT loan_id, status, min(effective_at) AS valid_from,
       lead(min(effective_at)) OVER (PARTITION BY loan_id ORDER BY min(effective_at)) AS valid_to,
       count(*) AS entries, first(outstanding_total ORDER BY effective_at) AS opening_total
FROM runs
GROUP BY loan_id, status, run
