, refs AS (
  SELECT 'stints' AS table_name, 'slot_class_section_id' AS column_name, slot_class_section_id AS uid,
         slot_class_section_id IN (SELECT _id FROM scheduled_classes) AS found FROM stints
  UNION ALL SELECT 'stints', 'volunteer_id', volunteer_id, volunteer_id IN (SELECT _id FROM volunteers) FROM stints
  UNION ALL SELECT 'scheduled_classes', 'slot_id', slot_id, slot_id IN (SELECT _id FROM slots) FROM scheduled_classes
  UNION ALL SELECT 'scheduled_classes', 'class_section_id', class_section_id, class_section_id IN (SELECT _id FROM sections) FROM scheduled_classes
  UNION ALL SELECT 'enrolments', 'child_id', child_id, child_id IN (SELECT _id FROM children) FROM enrolments
  UNION ALL SELECT 'enrolments', 'class_section_id', class_section_id, class_section_id IN (SELECT _id FROM sections) FROM enrolments
  UNION ALL SELECT 'sections', 'school_academic_year_id', school_academic_year_id, school_academic_year_id IN (SELECT _id FROM school_years) FROM sections
  UNION ALL SELECT 'slots', 'school_academic_year_id', school_academic_year_id, school_academic_year_id IN (SELECT _id FROM school_years) FROM slots
  UNION ALL SELECT 'children', 'school_id', school_id, school_id IN (SELECT _id FROM schools) FROM children
  UNION ALL SELECT 'holidays', 'school_id', school_id, school_id IN (SELECT _id FROM schools) FROM holidays
  UNION ALL SELECT 'school_years', 'school_id', school_id, school_id IN (SELECT _id FROM schools) FROM school_years)
SELECT table_name, column_name, uid AS missing_uid, count(*) AS rows FROM refs WHERE uid IS NOT NULL AND NOT found GROUP BY ALL
