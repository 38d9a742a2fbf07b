, newest AS (
  SELECT child_id, section_id FROM enr_e WHERE is_removed IS FALSE AND child_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY child_id ORDER BY created_date DESC, link_uid DESC) = 1)
SELECT k.child_id, k.school_id, regexp_replace(s.partner_name, '^\s+|\s+$', '', 'g') AS school_name, n.section_id, x.section_name
FROM ch_e k LEFT JOIN sch_l s ON k.school_id = s.partner_id
LEFT JOIN newest n ON k.child_id = n.child_id
LEFT JOIN sec_e x ON n.section_id = x.section_id
WHERE k.is_active IS TRUE AND k.is_removed IS FALSE
