, n AS (
  SELECT 'academic_years' AS table_name, max(_airbyte_extracted_at) AS newest FROM academic_years
  UNION ALL SELECT 'schools', max(_airbyte_extracted_at) FROM schools
  UNION ALL SELECT 'school_years', max(_airbyte_extracted_at) FROM school_years
  UNION ALL SELECT 'sections', max(_airbyte_extracted_at) FROM sections
  UNION ALL SELECT 'slots', max(_airbyte_extracted_at) FROM slots
  UNION ALL SELECT 'scheduled_classes', max(_airbyte_extracted_at) FROM scheduled_classes
  UNION ALL SELECT 'stints', max(_airbyte_extracted_at) FROM stints
  UNION ALL SELECT 'volunteers', max(_airbyte_extracted_at) FROM volunteers
  UNION ALL SELECT 'children', max(_airbyte_extracted_at) FROM children
  UNION ALL SELECT 'enrolments', max(_airbyte_extracted_at) FROM enrolments
  UNION ALL SELECT 'holidays', max(_airbyte_extracted_at) FROM holidays
  UNION ALL SELECT 'attendance_forms', max(_airbyte_extracted_at) FROM attendance_forms),
a AS (SELECT table_name, newest, (epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(newest)) / 3600000000.0 AS age_hours FROM n)
SELECT table_name, newest, age_hours, CASE WHEN age_hours > 24 THEN 'fail' WHEN age_hours > 12 THEN 'warn' ELSE 'pass' END AS status FROM a
