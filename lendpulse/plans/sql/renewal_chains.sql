WITH RECURSIVE chains (loan_id, root_loan_id, depth, chain_amount) AS (
    SELECT loan_id, loan_id, 0, coalesce(amount, 0)::DECIMAL(38, 2)
    FROM loans
    WHERE renews_loan_id IS NULL OR renews_loan_id = loan_id OR renews_loan_id NOT IN (SELECT loan_id FROM loans)
    UNION ALL
    SELECT loans.loan_id, root_loan_id, depth + 1, chain_amount + coalesce(amount, 0)
    FROM chains JOIN loans ON renews_loan_id = chains.loan_id AND renews_loan_id <> loans.loan_id
)
SELECT loan_id, root_loan_id, depth, chain_amount
FROM loans LEFT JOIN chains USING (loan_id)
