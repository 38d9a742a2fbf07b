, p AS (SELECT volunteer_uid, volunteer_id, right(regexp_replace(CAST(phone AS VARCHAR), '[^0-9]', '', 'g'), 10) AS phone_key
        FROM vol_e WHERE phone IS NOT NULL),
g AS (SELECT phone_key, count(DISTINCT volunteer_uid) AS group_size FROM p GROUP BY 1 HAVING count(DISTINCT volunteer_uid) >= 2)
SELECT p.volunteer_uid, p.volunteer_id, p.phone_key, g.group_size FROM p JOIN g USING (phone_key)
