, recruited AS (
  SELECT m.partner_id AS school_id, count(*) AS n FROM rec_l r JOIN sch_m m ON r.school_id = m._id WHERE r.is_removed IS FALSE GROUP BY 1),
assigned AS (
  SELECT y.school_id, count(DISTINCT v.volunteer_id) AS n
  FROM st_e t JOIN cls_e c ON t.scheduled_class_id = c.scheduled_class_id AND c.is_removed IS FALSE
  JOIN sec_e x ON c.section_id = x.section_id JOIN sy_e y ON x.school_year_id = y.school_year_id JOIN vol_e v ON t.volunteer_uid = v.volunteer_uid
  WHERE t.is_removed IS FALSE AND y.school_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT v.volunteer_id) > 0)
SELECT coalesce(r.school_id, a.school_id) AS school_id, coalesce(r.n, 0) AS recruited, coalesce(a.n, 0) AS assigned
FROM recruited r FULL JOIN assigned a ON r.school_id = a.school_id
