, k AS (
  SELECT 'enrolments' AS table_name, child_class_section_id AS business_id, _id FROM enrolments
  UNION ALL SELECT 'holidays', school_holiday_id, _id FROM holidays
  UNION ALL SELECT 'sections', class_section_id, _id FROM sections
  UNION ALL SELECT 'slots', slot_id, _id FROM slots
  UNION ALL SELECT 'scheduled_classes', slot_class_section_id, _id FROM scheduled_classes
  UNION ALL SELECT 'stints', slot_class_section_volunteer_id, _id FROM stints
  UNION ALL SELECT 'school_years', school_academic_year_id, _id FROM school_years
  UNION ALL SELECT 'children', child_id, _id FROM children)
SELECT table_name, business_id, count(DISTINCT _id) AS records FROM k WHERE business_id IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT _id) >= 2
