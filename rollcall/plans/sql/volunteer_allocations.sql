SELECT stint_id, scheduled_class_id, volunteer_id, school_id, academic_year_id, start_day, end_day, is_active, is_removed FROM alloc
