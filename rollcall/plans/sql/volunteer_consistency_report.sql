, r AS (
  SELECT *, CASE WHEN expected - cancelled = 0 THEN NULL
         ELSE sign(original) * sign(expected - cancelled)
              * CAST(((2 * abs(original) * 1000 + abs(expected - cancelled)) // (2 * abs(expected - cancelled))) AS DOUBLE) / 10 END AS rate
  FROM vcons)
SELECT r.volunteer_id, r.school_id, r.academic_year_id, regexp_replace(p.partner_name, '^\s+|\s+$', '', 'g') AS school_name,
  CASE WHEN s.is_active IS TRUE THEN 'Active' ELSE 'Inactive' END AS status,
  regexp_replace(u.user_display_name, '^\s+|\s+$', '', 'g') AS display_name, r.rate,
  CASE WHEN expected = 0 THEN 'No Sessions Yet' WHEN rate >= 90 THEN 'Healthy' WHEN rate >= 75 THEN 'At Risk' ELSE 'Unhealthy' END AS band
FROM r LEFT JOIN sch_l p ON r.school_id = p.partner_id
LEFT JOIN sys s ON r.school_id = s.school_id AND r.academic_year_id = s.academic_year_id
LEFT JOIN (SELECT * FROM volunteers QUALIFY row_number() OVER (PARTITION BY user_id_number ORDER BY modified_date DESC, _airbyte_extracted_at DESC, _id DESC, {{ties:volunteers}}) = 1) u
  ON r.volunteer_id = u.user_id_number
