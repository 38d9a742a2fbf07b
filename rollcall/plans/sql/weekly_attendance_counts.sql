, subs AS (
  SELECT form_id, 'childAttendance' AS collection, child_id, NULL::BIGINT AS volunteer_id, school_id, attended, session_start FROM csubs
  UNION ALL
  SELECT form_id, 'volunteerAttendance', NULL, volunteer_id, school_id, attended, session_start FROM vsubs)
SELECT school_id, CAST(session_start AS DATE) - CAST((dayofweek(CAST(session_start AS DATE)) + 6) % 7 AS INTEGER) AS week_start,
  count(DISTINCT child_id) FILTER (WHERE attended IS TRUE AND collection = 'childAttendance') AS children_present,
  count(DISTINCT volunteer_id) FILTER (WHERE attended IS TRUE AND collection = 'volunteerAttendance') AS volunteers_present,
  count(DISTINCT form_id) AS forms
FROM subs GROUP BY ALL
