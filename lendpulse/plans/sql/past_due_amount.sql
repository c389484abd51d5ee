SELECT ord, '$ Past Due ' || days || ' days' AS label,
       (SELECT sum(outstanding_total) FROM loans JOIN loan_history USING (loan_id)
        WHERE loans.collection_start_at BETWEEN DATE '2022-03-03' - days AND TIMESTAMP '2022-03-03 23:59:59'
       ) AS value
FROM (VALUES (1, 10), (2, 30), (3, 60), (4, 90)) horizons (ord, days)
