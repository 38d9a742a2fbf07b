, staff AS (
  SELECT DISTINCT x.school_id, t.volunteer_uid,
         nullif(regexp_replace(v.city, '^\s+|\s+$', '', 'g'), '') AS v_city,
         nullif(regexp_replace(v.state, '^\s+|\s+$', '', 'g'), '') AS v_state
  FROM st_e t JOIN cls_e c ON t.scheduled_class_id = c.scheduled_class_id
  JOIN sec_e x ON c.section_id = x.section_id
  JOIN vol_l v ON t.volunteer_uid = v._id
  WHERE t.is_removed IS FALSE)
, city_votes AS (
  SELECT school_id, v_city, count(*) AS n FROM staff WHERE school_id IS NOT NULL AND v_city IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY school_id ORDER BY count(*) DESC, v_city) = 1)
, state_votes AS (
  SELECT school_id, v_state FROM staff WHERE school_id IS NOT NULL AND v_state IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY school_id ORDER BY count(*) DESC, v_state) = 1)
SELECT s.partner_id AS school_id, regexp_replace(s.partner_name, '^\s+|\s+$', '', 'g') AS school_name,
  nullif(regexp_replace(s.city, '^\s+|\s+$', '', 'g'), '') AS city,
  nullif(regexp_replace(s.state, '^\s+|\s+$', '', 'g'), '') AS state,
  cv.v_city AS staff_city, cv.n AS staff_city_votes, sv.v_state AS staff_state,
  coalesce(nullif(regexp_replace(s.city, '^\s+|\s+$', '', 'g'), ''), cv.v_city) AS resolved_city,
  coalesce(nullif(regexp_replace(s.state, '^\s+|\s+$', '', 'g'), ''), sv.v_state) AS resolved_state,
  CASE WHEN nullif(regexp_replace(s.city, '^\s+|\s+$', '', 'g'), '') IS NOT NULL THEN 'school'
       WHEN cv.v_city IS NOT NULL THEN 'volunteers' END AS city_source
FROM sch_l s LEFT JOIN city_votes cv ON cv.school_id = s.partner_id LEFT JOIN state_votes sv ON sv.school_id = s.partner_id
