SELECT form_id, collection, CASE WHEN collection = 'childAttendance' THEN child_id END AS child_id, volunteer_id, school_id,
  scheduled_class_id, attended, week, session_start, entry_updated
FROM forms_t
WHERE school_id IS NOT NULL AND volunteer_id IS NOT NULL AND attendance_text IS NOT NULL AND session_start IS NOT NULL
  AND (collection = 'volunteerAttendance' OR child_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY form_id ORDER BY _airbyte_extracted_at DESC, collection DESC,
  CASE WHEN collection = 'childAttendance' THEN child_id END DESC NULLS LAST, volunteer_id DESC NULLS LAST, school_id DESC NULLS LAST,
  scheduled_class_id DESC NULLS LAST, attended DESC NULLS LAST, week DESC NULLS LAST, session_start DESC NULLS LAST,
  entry_updated DESC NULLS LAST) = 1
