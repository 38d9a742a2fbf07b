SELECT c.row_id, nullif(trim(c.chapter_id), '') AS chapter_id, trim(c.chapter_name) AS chapter_name, upper(nullif(trim(c.engine), '')) AS track,
       p.record_id AS partner_id, trim(p.partner_name) AS partner_name, coalesce(trim(c.chapter_id) = CAST(p.record_id AS VARCHAR), false) AS is_same_id
FROM chapter_sheet c JOIN {{crm:partners:partner_name, city_id, is_removed}} p ON contains(lower(trim(p.partner_name)), lower(trim(c.chapter_name)))
WHERE trim(c.chapter_name) <> '' AND p.is_removed IS FALSE
