SELECT y.school_id, '2025-2026' AS year_label, count(DISTINCT t.volunteer_uid) AS volunteers
FROM st_e t JOIN cls_e c ON t.scheduled_class_id = c.scheduled_class_id
JOIN sec_e x ON c.section_id = x.section_id
JOIN sy_e y ON x.school_year_id = y.school_year_id
WHERE t.is_active IS TRUE AND t.is_removed IS FALSE AND y.school_id IS NOT NULL
GROUP BY 1
