CASE WHEN json_type(number_json) = 'VARCHAR' THEN number_json ->> '$' END AS loan_number,
CASE WHEN regexp_full_match(time_json ->> '$', '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
          AND NOT starts_with(time_json ->> '$', '0000')
     THEN try_cast(time_json ->> '$' AS TIMESTAMP) END AS received_at,
CASE WHEN json_type(amount_json) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
     THEN try_cast(amount_json ->> '$' AS DECIMAL(18, 2)) END AS amount
