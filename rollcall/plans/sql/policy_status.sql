SELECT user_id, record_id AS application_id, coalesce(lower(trim(code_of_conduct)) IN ('true', 'yes', '1'), false) AS code_of_conduct,
  coalesce(lower(trim(child_protection)) IN ('true', 'yes', '1'), false) AS child_protection
FROM {{crm:applications:user_id, applied_at, code_of_conduct, child_protection}} WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY applied_at DESC NULLS LAST, record_id DESC) = 1
