SELECT loans.*
FROM loans JOIN borrowers USING (client_id)
WHERE created_at BETWEEN TIMESTAMP '2021-12-03' AND TIMESTAMP '2022-03-03 23:59:59'
