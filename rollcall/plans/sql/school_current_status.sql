SELECT school_id, academic_year_id, year_label, is_active FROM sys
QUALIFY row_number() OVER (PARTITION BY school_id ORDER BY academic_year_id DESC) = 1
