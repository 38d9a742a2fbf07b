, subs AS (
  SELECT form_id, 'childAttendance' AS collection, school_id, session_start, entry_updated FROM csubs
  UNION ALL
  SELECT form_id, 'volunteerAttendance', school_id, session_start, entry_updated FROM vsubs)
SELECT form_id, collection, school_id, datediff('day', CAST(session_start AS DATE), CAST(entry_updated AS DATE)) AS delay_days
FROM subs WHERE datediff('day', CAST(session_start AS DATE), CAST(entry_updated AS DATE)) >= 7
QUALIFY row_number() OVER (PARTITION BY form_id ORDER BY entry_updated DESC, collection DESC) = 1
