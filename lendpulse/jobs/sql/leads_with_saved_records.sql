SELECT loan_number, received_at FROM leads
UNION ALL
SELECT loan_number, received_at FROM (${valid_lead_records})
