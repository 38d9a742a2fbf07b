SELECT child_id, scheduled_class_id, session_start, count(DISTINCT form_id) AS submissions,
  arg_max(attended, (entry_updated, form_id)) AS latest_attended,
  coalesce(min(attended) <> max(attended), false) AS changed
FROM csubs GROUP BY ALL HAVING count(DISTINCT form_id) >= 2
