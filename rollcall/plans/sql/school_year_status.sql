SELECT school_id, academic_year_id, year_label, school_year_id, is_active FROM sys
