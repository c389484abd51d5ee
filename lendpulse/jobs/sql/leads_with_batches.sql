WITH typed AS (
    SELECT *, ${typed_members}
    FROM (
        SELECT reply_id, members, members[1] AS number_json, members[2] AS time_json, members[3] AS amount_json
        FROM (SELECT reply_id, unnest(objects) -> '$.*' AS members FROM (${usable_replies}))
    )
), refused AS (
    SELECT reply_id
    FROM typed
    WHERE len(members) <> 3
       OR (loan_number IS NULL AND json_type(number_json) <> 'NULL')
       OR (received_at IS NULL AND json_type(time_json) <> 'NULL')
       OR (amount IS NULL AND json_type(amount_json) <> 'NULL')
)
SELECT loan_number, received_at, amount FROM typed ANTI JOIN refused USING (reply_id)
UNION ALL
SELECT loan_number, received_at, NULL FROM leads
