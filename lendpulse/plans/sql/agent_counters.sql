WITH objects AS (
    SELECT agent, stat_at,
           CASE WHEN json_valid(obj) THEN CASE WHEN json_type(obj) = 'OBJECT' THEN obj END END AS doc
    FROM agent_stats
), numbers AS (
    SELECT *,
           try_cast(regexp_extract(doc ->> '$.logged', '^[-+.eE0-9]+$') AS DOUBLE) AS raw_logged,
           try_cast(regexp_extract(doc ->> '$.occupation', '^[-+.eE0-9]+$') AS DOUBLE) AS raw_occupation
    FROM objects
)
SELECT agent, stat_at,
       CASE WHEN raw_logged > 900 THEN 900 ELSE raw_logged END AS logged,
       CASE WHEN raw_occupation > 900 THEN 900 ELSE raw_occupation END AS occupation,
       coalesce(raw_logged > 900 OR raw_occupation > 900, false) AS capped,
       CASE WHEN doc IS NULL THEN 'unreadable'
            WHEN raw_logged IS NULL THEN 'no_logged'
            WHEN raw_logged <= 0 THEN 'logged_out'
            WHEN raw_occupation IS NULL THEN 'no_occupation'
            ELSE 'ok' END AS state
FROM numbers
