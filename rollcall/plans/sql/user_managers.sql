, mgr AS (
  SELECT * FROM vol_l WHERE user_id_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id_number ORDER BY modified_date DESC, _airbyte_extracted_at DESC, _id DESC) = 1)
SELECT v._id AS volunteer_uid, v.user_id_number AS volunteer_id,
  regexp_replace(v.user_display_name, '^\s+|\s+$', '', 'g') AS display_name,
  regexp_replace(v.user_role, '^[A-Z0-9_]{2,}\.', '') AS role, v.is_active,
  v.reporting_manager_user_id AS manager_id,
  regexp_replace(m.user_display_name, '^\s+|\s+$', '', 'g') AS manager_name,
  regexp_replace(m.user_role, '^[A-Z0-9_]{2,}\.', '') AS manager_role,
  m.is_active AS manager_is_active,
  CASE WHEN v.reporting_manager_user_id IS NULL THEN NULL ELSE m._id IS NOT NULL END AS manager_found
FROM vol_l v LEFT JOIN mgr m ON v.reporting_manager_user_id = m.user_id_number
