WITH fields AS (
    SELECT unnest(parts) AS field, generate_subscripts(parts, 1)::INTEGER AS position
    FROM (SELECT string_split(params, ':') AS parts FROM calls)
)
SELECT position,
       CASE WHEN contains(field, '=') THEN string_split(field, '=')[1] ELSE '' END AS name,
       count(*) AS calls,
       count(*) FILTER (length(string_split(field, '=')[-1]) < 2) AS short_values,
       count(*) FILTER (regexp_full_match(string_split(field, '=')[-1], '[0-9]+')) AS numeric_values
FROM fields
GROUP BY ALL
