WITH winners AS (
    SELECT loan_number, received_at, record_id
    FROM (${valid_lead_records})
    QUALIFY row_number() OVER (PARTITION BY loan_number ORDER BY saved_at DESC, record_id DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT loan_number, received_at, NULL FROM leads ANTI JOIN winners USING (loan_number)
