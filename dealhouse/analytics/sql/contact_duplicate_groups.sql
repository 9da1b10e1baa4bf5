WITH RECURSIVE spelled AS (
    SELECT contact_id, regexp_replace(mobile_phone, '[^0-9]', '', 'g') AS digits,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS address
    FROM current_contacts WHERE contact_id IS NOT NULL
),
handles(contact_id, handle) AS (
    SELECT contact_id, address FROM spelled
    WHERE address LIKE '%@%' AND address <> 'none@placeholder.example'
    UNION ALL
    SELECT contact_id, digits FROM spelled WHERE length(digits) >= 7
),
reach(contact_id, other) AS (
    SELECT contact_id, contact_id FROM spelled
    UNION
    SELECT reach.contact_id, far.contact_id
    FROM reach
    JOIN handles AS near ON near.contact_id = reach.other
    JOIN handles AS far ON far.handle = near.handle
)
SELECT contact_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
