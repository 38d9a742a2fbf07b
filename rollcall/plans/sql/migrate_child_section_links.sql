SELECT e.child_class_section_id AS link_id, c.child_id, x.class_section_id AS section_id, e.is_active,
  CAST(1 AS BIGINT) AS created_by, CAST(1 AS BIGINT) AS updated_by, NULL::TIMESTAMPTZ AS deleted_at
FROM enrolments e LEFT JOIN ch_m c ON e.child_id = c._id JOIN sec_m x ON e.class_section_id = x._id
QUALIFY row_number() OVER (PARTITION BY e.child_class_section_id ORDER BY e.modified_date DESC, e._id DESC, {{ties:enrolments:e}}) = 1
