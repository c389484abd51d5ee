VALUES ('New Loan'), ('Pending Collection'), ('Pending Paid Off'), ('Returned Item Pending Paid Off'),
       ('Returned Item')
