, mc AS (
  SELECT c.slot_class_section_id AS scheduled_class_id, CASE WHEN c.is_removed IS TRUE THEN c.modified_date END AS deleted_at
  FROM scheduled_classes c JOIN slot_m l ON c.slot_id = l._id JOIN sec_m x ON c.class_section_id = x._id
  JOIN slot_e e ON e.slot_id = l.slot_id
  WHERE e.school_year_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.slot_class_section_id ORDER BY c.modified_date DESC, c._airbyte_extracted_at DESC, c._id DESC, {{ties:scheduled_classes:c}}) = 1),
t AS (
  SELECT s.*, k.slot_class_section_id AS class_id, mc.deleted_at AS class_deleted
  FROM stints s JOIN cls_m k ON s.slot_class_section_id = k._id JOIN mc ON mc.scheduled_class_id = k.slot_class_section_id)
SELECT t.slot_class_section_volunteer_id AS stint_id, t.class_id AS scheduled_class_id, v.volunteer_id, t.is_active,
  t.created_date AS created_at,
  coalesce(t.class_deleted, CASE WHEN t.is_removed IS TRUE OR t.is_active IS FALSE THEN
    least((SELECT min(t2.created_date) FROM t t2 WHERE t2.class_id = t.class_id AND t2.created_date > t.created_date), t.modified_date) END) AS deleted_at
FROM t LEFT JOIN vol_e v ON t.volunteer_id = v.volunteer_uid
