SELECT form_id, child_id, school_id, volunteer_id, scheduled_class_id, attended, weekday, week, session_start, entry_started, entry_updated FROM csubs
