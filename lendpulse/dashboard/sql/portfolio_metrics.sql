['number_of_loans_outstanding', 'dollar_outstanding', 'newcustomers', 'newcustomers_st01', 'newcustomers_st02',
 'number_of_loans_past_due', 'dollars_in_past_due', 'returned_percent', 'charged_off_percent', 'fpd', 'spd', 'tpd']
