SELECT s.partner_id AS school_id, regexp_replace(s.partner_name, '^\s+|\s+$', '', 'g') AS school_name,
       v.user_id_number AS organiser_id,
       regexp_replace(v.user_display_name, '^\s+|\s+$', '', 'g') AS organiser_name,
       v.user_login AS organiser_login
FROM sch_l s LEFT JOIN vol_l v ON s.co_id = v._id
WHERE s.converted IS TRUE AND s.is_removed IS FALSE
