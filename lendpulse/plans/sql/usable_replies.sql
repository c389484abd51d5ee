SELECT reply_id, objects
FROM (
    SELECT reply_id,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN body -> '$[*]' END END AS objects
    FROM source_replies
)
WHERE len(list_filter(objects, lambda element: json_type(element) <> 'OBJECT')) = 0
