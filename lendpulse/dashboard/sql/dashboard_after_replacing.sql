SELECT screen, metric, ord, label, value
FROM (${saved_points}) ANTI JOIN slots USING (screen, metric)
WHERE doc_id = (SELECT doc_id FROM (${readable_documents}) ORDER BY saved_at DESC, doc_id DESC LIMIT 1)
UNION ALL
SELECT screen, metric, coalesce(ord, 0), label, value::DOUBLE
FROM slots LEFT JOIN fresh USING (metric)
