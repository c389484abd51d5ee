SELECT record_id, saved_at, loan_number, received_at
FROM (
    SELECT DISTINCT record_id, saved_at, ${typed_members}
    FROM (
        SELECT *, doc -> '$.DisplayNumber' AS number_json, doc -> '$.DateApplicationReceived' AS time_json,
               NULL::JSON AS amount_json
        FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM lead_records)
    )
)
WHERE loan_number <> '' AND received_at IS NOT NULL
