SELECT r.school_volunteer_id, r.academic_year, m.partner_id AS school_id, v.volunteer_id,
       regexp_replace(s.partner_name, '^\s+|\s+$', '', 'g') AS school_name, nullif(regexp_replace(s.city, '^\s+|\s+$', '', 'g'), '') AS city,
       v.display_name AS user_name, v.role, v.phone, v.user_login
FROM rec_l r LEFT JOIN sch_m m ON r.school_id = m._id LEFT JOIN sch_l s ON m.partner_id = s.partner_id AND s.is_removed IS FALSE
LEFT JOIN vol_e v ON r.volunteer_id = v.volunteer_uid
WHERE r.is_removed IS FALSE
