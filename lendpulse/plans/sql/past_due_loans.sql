SELECT ord, label,
       (SELECT count(*) FROM loans
        WHERE collection_start_at >= since AND (ord = 4 OR collection_start_at <= TIMESTAMP '2022-03-03 23:59:59')
       ) AS value
FROM (VALUES (1, '1 - 10 days', TIMESTAMP '2022-02-21'), (2, '1 - 30 days', TIMESTAMP '2022-02-01'),
             (3, '1 - 60 days', TIMESTAMP '2022-01-02'), (4, '90 days', TIMESTAMP '2021-12-03'))
    horizons (ord, label, since)
