WITH versions AS (
    SELECT doc_id, lag(doc_id) OVER (ORDER BY saved_at, doc_id) AS previous_doc_id
    FROM (${readable_documents})
    QUALIFY previous_doc_id IS NOT NULL
), packed AS (
    SELECT doc_id AS holder, screen, metric, max(ord) AS points, list((label, value) ORDER BY ord) AS content
    FROM (${saved_points})
    GROUP BY ALL
)
SELECT doc_id, previous_doc_id, screen, metric, earlier.points AS points_before, later.points AS points_after,
       CASE WHEN points_before IS NULL THEN 'added'
            WHEN points_after IS NULL THEN 'removed'
            WHEN points_before > 0 AND points_after = 0 THEN 'blanked'
            WHEN points_before = points_after AND earlier.content IS NOT DISTINCT FROM later.content THEN 'unchanged'
            ELSE 'changed' END AS change
FROM (FROM versions JOIN packed ON holder = previous_doc_id) AS earlier
FULL JOIN (FROM versions JOIN packed ON holder = doc_id) AS later USING (doc_id, previous_doc_id, screen, metric)
