, v AS (
  SELECT f.* FROM forms_t f
  WHERE collection = 'volunteerAttendance' AND volunteer_id IS NOT NULL AND school_id IS NOT NULL
    AND attendance_text IS NOT NULL AND session_start IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY form_id ORDER BY _airbyte_extracted_at DESC, volunteer_id DESC NULLS LAST, school_id DESC NULLS LAST,
    scheduled_class_id DESC NULLS LAST, attended DESC NULLS LAST, week DESC NULLS LAST, session_start DESC NULLS LAST,
    entry_updated DESC NULLS LAST, feedback DESC NULLS LAST) = 1)
SELECT form_id, volunteer_id, school_id, scheduled_class_id, attended, week, session_start, entry_updated,
  feedback,
  MAP(['q5', 'q1_1', 'q1_2', 'q1_3', 'q1_4', 'q2_1', 'q2_2', 'q2_3', 'q2_4', 'q3_1', 'q3_2', 'q3_3', 'q3_4', 'q4_1', 'q4_2', 'q4_3', 'q4_4'],
      [nullif(trim(json_extract_string(main, '$.volunteerAttendance_q5')), ''),
       nullif(trim(json_extract_string(main, '$.volunteerAttendance_q1_1')), ''), nullif(trim(json_extract_string(main, '$.volunteerAttendance_q1_2')), ''),
       nullif(trim(json_extract_string(main, '$.volunteerAttendance_q1_3')), ''), nullif(trim(json_extract_string(main, '$.volunteerAttendance_q1_4')), ''),
       nullif(trim(json_extract_string(main, '$.volunteerAttendance_q2_1')), ''), nullif(trim(json_extract_string(main, '$.volunteerAttendance_q2_2')), ''),
       nullif(trim(json_extract_string(main, '$.volunteerAttendance_q2_3')), ''), nullif(trim(json_extract_string(main, '$.volunteerAttendance_q2_4')), ''),
       nullif(trim(json_extract_string(main, '$.volunteerAttendance_q3_1')), ''), nullif(trim(json_extract_string(main, '$.volunteerAttendance_q3_2')), ''),
       nullif(trim(json_extract_string(main, '$.volunteerAttendance_q3_3')), ''), nullif(trim(json_extract_string(main, '$.volunteerAttendance_q3_4')), ''),
       nullif(trim(json_extract_string(main, '$.volunteerAttendance_q4_1')), ''), nullif(trim(json_extract_string(main, '$.volunteerAttendance_q4_2')), ''),
       nullif(trim(json_extract_string(main, '$.volunteerAttendance_q4_3')), ''), nullif(trim(json_extract_string(main, '$.volunteerAttendance_q4_4')), '')]) AS answers,
  NULL::BIGINT AS substitute_id
FROM v
