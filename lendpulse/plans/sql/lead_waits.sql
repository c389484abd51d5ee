SELECT leads.loan_number, received_at, epoch_us(min(call_at)) - epoch_us(received_at) AS wait_micros
FROM leads
LEFT JOIN (FROM (${numbered_calls}) WHERE peer_account NOT IN ('PowerDialer', 'Predictive')) contacts
    ON contacts.loan_number = leads.loan_number AND call_at >= received_at
GROUP BY leads.loan_number, received_at
