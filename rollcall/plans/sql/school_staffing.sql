, conv AS (SELECT partner_id AS school_id, confirmed_child_count FROM sch_l WHERE converted IS TRUE AND is_removed IS FALSE),
lcls AS (
  SELECT c.scheduled_class_id, x.school_id,
    EXISTS (SELECT 1 FROM st_e t WHERE t.scheduled_class_id = c.scheduled_class_id AND t.is_removed IS FALSE) AS staffed
  FROM cls_e c LEFT JOIN sec_e x ON c.section_id = x.section_id WHERE c.is_removed IS FALSE)
SELECT v.school_id,
  (SELECT count(DISTINCT scheduled_class_id) FROM lcls l WHERE l.school_id = v.school_id AND staffed) AS staffed_classes,
  (SELECT count(DISTINCT scheduled_class_id) FROM lcls l WHERE l.school_id = v.school_id AND NOT staffed) AS unstaffed_classes,
  v.confirmed_child_count AS contracted_children, coalesce(k.active_children, 0) AS actual_children
FROM conv v LEFT JOIN child_counts k USING (school_id)
