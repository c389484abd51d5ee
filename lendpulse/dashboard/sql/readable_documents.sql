SELECT *
FROM (SELECT doc_id, saved_at, CASE WHEN json_valid(body) THEN body END AS doc FROM dashboard_docs)
WHERE json_type(doc) = 'OBJECT'
