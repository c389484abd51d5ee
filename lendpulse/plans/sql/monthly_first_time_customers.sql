SELECT month, count(client_id) AS sign_ups,
       count(*) FILTER (client_id = first_client_id) AS first_time,
       count(*) FILTER (client_id <> first_client_id) AS known
FROM (${last_three_months})
LEFT JOIN (FROM borrowers JOIN (${borrower_identity_groups}) USING (client_id))
    ON date_trunc('month', created_at) = month
GROUP BY month
