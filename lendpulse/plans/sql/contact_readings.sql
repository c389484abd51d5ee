SELECT call_id, call_at, CASE WHEN regexp_full_match(age, '[0-9]') THEN age::INTEGER ELSE 0 END AS reading
FROM (SELECT *, string_split(string_split(params, ':')[1:3][-1], '=')[-1] AS age FROM calls)
WHERE campaign IN ('LOANS<-', 'LOANPredictive<-')
  AND peer_account NOT IN ('PowerDialer', 'Predictive')
  AND length(age) < 2
