SELECT c.scheduled_class_id, c.scheduled_class_uid FROM cls_e c
WHERE c.is_removed IS FALSE AND NOT EXISTS (SELECT 1 FROM stints t WHERE t.slot_class_section_id = c.scheduled_class_uid)
