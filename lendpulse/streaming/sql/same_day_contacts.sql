SELECT leads.loan_number, received_at, min(call_at) AS contacted_at, count(DISTINCT call_id) AS attempts
FROM leads
LEFT JOIN (FROM (${numbered_calls}) WHERE peer_account NOT IN ('PowerDialer', 'Predictive')) contacts
    ON contacts.loan_number = leads.loan_number AND call_at::DATE = received_at::DATE AND call_at >= received_at
WHERE leads.loan_number <> '' AND received_at IS NOT NULL
GROUP BY leads.loan_number, received_at
