SELECT t.stint_id, t.scheduled_class_id, t.volunteer_uid, c.section_id, c.slot_id, y.school_id, y.academic_year_id,
  t.is_active, t.is_removed, CAST(timezone('UTC', t.created_date) AS DATE) AS created_day,
  CAST(timezone('UTC', t.modified_date) AS DATE) AS modified_day
FROM st_e t LEFT JOIN cls_e c ON t.scheduled_class_id = c.scheduled_class_id
LEFT JOIN sec_e x ON c.section_id = x.section_id
LEFT JOIN slot_e l ON c.slot_id = l.slot_id
LEFT JOIN sy_e y ON coalesce(x.school_year_id, l.school_year_id) = y.school_year_id
