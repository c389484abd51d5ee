SELECT * FROM (${new_customer_store_loans})
UNION ALL SELECT 'number_of_loans_outstanding', * FROM (${outstanding_loans})
UNION ALL SELECT 'dollar_outstanding', * FROM (${outstanding_principal})
UNION ALL SELECT 'newcustomers', * FROM (${new_customers})
UNION ALL SELECT 'number_of_loans_past_due', * FROM (${past_due_loans})
UNION ALL SELECT 'dollars_in_past_due', * FROM (${past_due_amount})
UNION ALL SELECT 'returned_percent', * FROM (${returned_percent})
UNION ALL SELECT 'charged_off_percent', * FROM (${charged_off_percent})
UNION ALL SELECT 'fpd', * FROM (${first_payment_default})
UNION ALL SELECT 'spd', * FROM (${second_payment_default})
UNION ALL SELECT 'tpd', * FROM (${third_payment_default})
