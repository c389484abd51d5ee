WITH incoming AS (
    SELECT loan_number, min(applied_at) AS received_at
    FROM loans
    WHERE loan_number <> '' AND applied_at IS NOT NULL
    GROUP BY loan_number
)
SELECT *, 'matched' AS action FROM incoming SEMI JOIN leads USING (loan_number)
UNION ALL
SELECT *, 'inserted' FROM incoming ANTI JOIN leads USING (loan_number)
UNION ALL
SELECT loan_number, received_at, 'kept' FROM leads ANTI JOIN incoming USING (loan_number)
