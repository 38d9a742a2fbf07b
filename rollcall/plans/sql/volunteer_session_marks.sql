, marks AS (
  SELECT form_id, volunteer_id, school_id, scheduled_class_id, CAST(session_start AS DATE) AS mark_day,
         CASE WHEN attended THEN 'PRESENT' ELSE 'ABSENT' END AS status
  FROM vsubs WHERE attended IS NOT NULL)
, cal AS (
  SELECT d.scheduled_class_id, d.session_day, h.session_day IS NOT NULL AS is_cancelled
  FROM sdates_all d
  LEFT JOIN cal_hits h ON d.scheduled_class_id = h.scheduled_class_id AND d.academic_year_id = h.academic_year_id
                      AND d.school_id = h.school_id AND d.session_day = h.session_day)
, best AS (
  SELECT m.form_id, c.session_day, c.is_cancelled, datediff('day', m.mark_day, c.session_day) AS days_to_session
  FROM marks m JOIN cal c ON m.scheduled_class_id = c.scheduled_class_id
   AND c.session_day BETWEEN m.mark_day AND m.mark_day + 1
  QUALIFY row_number() OVER (PARTITION BY m.form_id ORDER BY datediff('day', m.mark_day, c.session_day),
                                                         c.session_day DESC, c.is_cancelled DESC) = 1)
SELECT m.form_id, m.volunteer_id, m.school_id, m.scheduled_class_id, m.mark_day, m.status,
       b.session_day, b.days_to_session, b.is_cancelled, b.session_day IS NOT NULL AS matched
FROM marks m LEFT JOIN best b ON m.form_id = b.form_id
