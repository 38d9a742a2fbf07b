, r AS (
  SELECT *, CASE WHEN happened = 0 THEN NULL ELSE CAST(((2 * attended * 1000 + happened) // (2 * happened)) AS DOUBLE) / 10 END AS rate
  FROM ccons)
SELECT r.child_id, r.school_id, r.academic_year_id, regexp_replace(p.partner_name, '^\s+|\s+$', '', 'g') AS school_name,
  CASE WHEN s.is_active IS TRUE THEN 'Active' ELSE 'Inactive' END AS status, r.rate,
  CASE WHEN happened = 0 THEN 'No Sessions Yet' WHEN rate >= 90 THEN 'Healthy' WHEN rate >= 75 THEN 'At Risk' ELSE 'Unhealthy' END AS band
FROM r LEFT JOIN sch_l p ON r.school_id = p.partner_id
LEFT JOIN sys s ON r.school_id = s.school_id AND r.academic_year_id = s.academic_year_id
