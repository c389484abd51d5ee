SELECT reply_id, position, ${typed_members}
FROM (
    SELECT *, element -> '$.DisplayNumber' AS number_json, element -> '$.DateApplicationReceived' AS time_json,
           element -> '$.LoanAmount' AS amount_json
    FROM (
        SELECT reply_id, unnest(objects) AS element, generate_subscripts(objects, 1)::INTEGER AS position
        FROM (${usable_replies})
    )
)
