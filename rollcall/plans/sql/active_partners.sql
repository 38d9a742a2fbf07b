, agreement AS (
  SELECT * FROM {{crm:partner_agreements:partner_id, conversion_stage, is_removed}} WHERE is_removed IS FALSE
  QUALIFY row_number() OVER (PARTITION BY partner_id ORDER BY created_at DESC, record_id DESC) = 1),
organiser AS (
  SELECT * FROM {{crm:partner_cos:partner_id, co_id}}
  QUALIFY row_number() OVER (PARTITION BY partner_id ORDER BY updated_at DESC, created_at DESC, record_id DESC) = 1)
SELECT p.record_id AS partner_id, nullif(trim(p.partner_name), '') AS partner_name, p.city_id, o.co_id, trim(u.user_display_name) AS co_name
FROM {{crm:partners:partner_name, city_id, is_removed}} p
JOIN agreement a ON p.record_id = a.partner_id AND a.conversion_stage = 'converted'
LEFT JOIN organiser o ON p.record_id = o.partner_id LEFT JOIN usr_l u ON o.co_id = u.user_id_number
WHERE p.is_removed IS FALSE
