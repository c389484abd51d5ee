WITH RECURSIVE contacts AS (
    SELECT client_id, 'phone' AS kind, regexp_replace(phone, '[^0-9]', '', 'g') AS contact FROM borrowers
    UNION ALL
    SELECT client_id, 'email', lower(trim(email, ' ')) FROM borrowers
), telling AS (
    SELECT * FROM contacts WHERE contact <> '' QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 20
), links AS (
    SELECT one.client_id AS a, other.client_id AS b FROM telling one JOIN telling other USING (kind, contact)
), reached (client_id, member) AS (
    SELECT client_id, client_id FROM borrowers
    UNION
    SELECT client_id, b FROM reached JOIN links ON a = member
)
SELECT reached.client_id, first(member ORDER BY created_at NULLS LAST, member) AS first_client_id,
       count(*) AS group_size
FROM reached JOIN borrowers ON borrowers.client_id = member
GROUP BY reached.client_id
