SELECT metric, 1 AS ord, 'New customers count' AS label, count(loan_id) AS value
FROM (VALUES ('newcustomers_st01', ' ST01-LeadBuy-ELW'), ('newcustomers_st02', 'ST02-Organic-ELW'))
    stores (metric, store_name)
LEFT JOIN (${new_customer_loans}) USING (store_name)
GROUP BY metric
