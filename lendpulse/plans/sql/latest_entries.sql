SELECT loan_id, entry_id, effective_at, status, outstanding_principal, outstanding_total
FROM (${standing_entries})
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY effective_at DESC) = 1
