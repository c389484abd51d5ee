SELECT call_at::DATE AS day, campaign, count(*) AS calls, max(params) AS example_params
FROM calls
WHERE call_at IS NOT NULL AND campaign IN ('LOANS<-', 'LOANPredictive<-')
GROUP BY ALL
