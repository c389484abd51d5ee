SELECT month, count(DISTINCT client_id) AS customers
FROM (${last_three_months})
LEFT JOIN loans ON date_trunc('month', collection_start_at) = month AND status IN ('Charged Off', 'Returned Item')
GROUP BY month
