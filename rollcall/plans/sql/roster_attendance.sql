, held_days AS (SELECT DISTINCT scheduled_class_id, session_day FROM cbd WHERE session_day IS NOT NULL),
texts AS (
  SELECT form_id, main FROM forms_t WHERE collection = 'volunteerAttendance'
  QUALIFY row_number() OVER (PARTITION BY form_id ORDER BY _airbyte_extracted_at DESC) = 1),
given AS (
  SELECT v.scheduled_class_id, v.session_day, q.question, s.entry_updated, v.form_id,
         nullif(trim(json_extract_string(t.main, '$.volunteerAttendance_' || q.question)), '') AS answer
  FROM vbd v JOIN vsubs s USING (form_id) JOIN texts t USING (form_id), (VALUES ('q5'), ('q1_1'), ('q2_1'), ('q3_1'), ('q4_1')) q(question)),
answers AS (
  SELECT scheduled_class_id, session_day, max(answer) FILTER (WHERE question = 'q5') AS answer_q5, max(answer) FILTER (WHERE question = 'q1_1') AS answer_q1_1,
         max(answer) FILTER (WHERE question = 'q2_1') AS answer_q2_1, max(answer) FILTER (WHERE question = 'q3_1') AS answer_q3_1,
         max(answer) FILTER (WHERE question = 'q4_1') AS answer_q4_1
  FROM (SELECT * FROM given WHERE answer IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY scheduled_class_id, session_day, question ORDER BY entry_updated DESC NULLS LAST, form_id DESC) = 1)
  GROUP BY ALL)
SELECT h.scheduled_class_id, h.session_day, a.child_id, a.school_id, a.academic_year_id, m.n IS NOT NULL AS is_marked, m.attended,
       answer_q5, answer_q1_1, answer_q2_1, answer_q3_1, answer_q4_1
FROM held_days h JOIN (SELECT DISTINCT scheduled_class_id, child_id, school_id, academic_year_id FROM calloc) a USING (scheduled_class_id)
LEFT JOIN (SELECT scheduled_class_id, session_day, child_id, count(*) AS n, bool_or(attended) AS attended FROM cbd GROUP BY ALL) m
  ON m.scheduled_class_id = h.scheduled_class_id AND m.session_day = h.session_day AND m.child_id = a.child_id
LEFT JOIN answers w ON w.scheduled_class_id = h.scheduled_class_id AND w.session_day = h.session_day
