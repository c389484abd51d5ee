SELECT month, count(client_id) AS customers
FROM (${last_three_months})
LEFT JOIN borrowers ON date_trunc('month', created_at) = month
GROUP BY month
