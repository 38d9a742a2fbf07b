SELECT academic_year_id AS year_id, regexp_replace(label, '^\s+|\s+$', '', 'g') AS label,
  row_number() OVER (ORDER BY modified_date DESC, _id DESC) = 1 AS is_current,
  created_date AS created_at, modified_date AS updated_at, NULL::TIMESTAMPTZ AS deleted_at
FROM academic_years
