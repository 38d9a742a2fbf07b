, marked AS (
  SELECT child_id, scheduled_class_id, count(DISTINCT form_id) AS marks, min(CAST(session_start AS DATE)) AS first_marked, max(CAST(session_start AS DATE)) AS last_marked
  FROM csubs GROUP BY ALL),
placed AS (SELECT DISTINCT child_id, scheduled_class_id FROM calloc)
SELECT coalesce(p.child_id, m.child_id) AS child_id, coalesce(p.scheduled_class_id, m.scheduled_class_id) AS scheduled_class_id,
       p.child_id IS NOT NULL AS is_placed, m.child_id IS NOT NULL AS is_marked, coalesce(marks, 0) AS marks, first_marked, last_marked
FROM placed p FULL JOIN marked m ON p.child_id = m.child_id AND p.scheduled_class_id = m.scheduled_class_id
