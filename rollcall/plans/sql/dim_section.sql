SELECT section_id, school_id, school_year_id, section_name, class_name, is_active FROM sec_e WHERE is_removed IS FALSE
