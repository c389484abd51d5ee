SELECT unnest([DATE '2021-12-01', DATE '2022-01-01', DATE '2022-02-01']) AS month
