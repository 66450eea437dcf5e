-- Every two clients who share a contact, in both directions.
contacts AS (
    SELECT clientid, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM bank_clients WHERE contains(email, '@')
    UNION ALL
    SELECT clientid, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM bank_clients WHERE length(digits) >= 7 AND digits NOT LIKE '%0000000'
),
links AS (
    SELECT DISTINCT a.clientid, b.clientid AS other FROM contacts a JOIN contacts b USING (contact)
    WHERE a.clientid <> b.clientid
)
