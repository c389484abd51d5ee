SELECT store, wanted AS status, count(loan_id) AS loans,
       count(*) FILTER (store_name = store AND loans.status = wanted) AS exact_loans
FROM (
    SELECT store,
           unnest(['New Loan', 'Pending Collection', 'Pending Paid Off', 'Returned Item Pending Paid Off',
                   'Returned Item', 'Returned Item Paid Off', 'Charged Off']) AS wanted
    FROM (VALUES (' ST01-LeadBuy-ELW'), ('ST02-Organic-ELW')) stores (store)
)
LEFT JOIN (FROM loans WHERE regexp_full_match(store_name || status, '[[:ascii:]]*')) loans
    ON lower(rtrim(store_name, ' ')) = lower(store) AND lower(rtrim(loans.status, ' ')) = lower(wanted)
GROUP BY store, wanted
