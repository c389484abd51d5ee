SELECT reply_id, objects IS NOT NULL AS usable,
       list_transform(coalesce(objects, []), lambda element:
           CASE WHEN json_type(element, '$.DisplayNumber') = 'VARCHAR' THEN element ->> '$.DisplayNumber' END
       ) AS labels,
       list_transform(coalesce(objects, []), lambda element:
           CASE WHEN json_type(element, '$.LoanAmount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (element ->> '$.LoanAmount')::DOUBLE END
       ) AS datasets
FROM source_replies LEFT JOIN (${usable_replies}) USING (reply_id)
