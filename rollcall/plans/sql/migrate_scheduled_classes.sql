, mc AS (
  SELECT c.slot_class_section_id AS scheduled_class_id, l.slot_id, x.class_section_id AS section_id, e.school_year_id,
    c.is_active, CASE WHEN c.is_removed IS TRUE THEN c.modified_date END AS deleted_at
  FROM scheduled_classes c JOIN slot_m l ON c.slot_id = l._id JOIN sec_m x ON c.class_section_id = x._id
  JOIN slot_e e ON e.slot_id = l.slot_id
  WHERE e.school_year_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.slot_class_section_id ORDER BY c.modified_date DESC, c._airbyte_extracted_at DESC, c._id DESC, {{ties:scheduled_classes:c}}) = 1)
SELECT * FROM mc
