SELECT partner_id AS school_id, _id AS school_uid, regexp_replace(partner_name, '^\s+|\s+$', '', 'g') AS name,
       nullif(regexp_replace(city, '^\s+|\s+$', '', 'g'), '') AS city, nullif(regexp_replace(state, '^\s+|\s+$', '', 'g'), '') AS state,
       converted, is_removed, confirmed_child_count, CAST(timezone('UTC', created_date) AS DATE) AS created_day
FROM sch_l
