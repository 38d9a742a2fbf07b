SELECT school_year_id, school_id, academic_year_id, is_active, is_removed, created_date AS created_at, modified_date AS updated_at,
  NULL::TIMESTAMPTZ AS deleted_at
FROM sy_e
