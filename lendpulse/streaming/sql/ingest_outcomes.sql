SELECT DISTINCT record_id, CASE WHEN loan_number IS NULL THEN 'quarantined' ELSE 'saved' END AS outcome,
       loan_number, received_at
FROM lead_records LEFT JOIN (${valid_lead_records}) USING (record_id)
