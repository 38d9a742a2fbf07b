SELECT child_id, scheduled_class_id, school_id, academic_year_id, weekday FROM calloc
