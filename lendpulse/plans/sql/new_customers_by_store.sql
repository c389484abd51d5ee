SELECT trim(store_name, ' ') AS store, count(DISTINCT client_id) AS customers, count(*) AS loans
FROM (${new_customer_loans})
GROUP BY store
