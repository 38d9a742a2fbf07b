, agreement AS (
  SELECT * FROM {{crm:partner_agreements:partner_id, conversion_stage, is_removed}} WHERE is_removed IS FALSE
  QUALIFY row_number() OVER (PARTITION BY partner_id ORDER BY created_at DESC, record_id DESC) = 1),
mou AS (
  SELECT * FROM {{crm:mous:partner_id, mou_status, mou_start_date, mou_end_date}}
  QUALIFY row_number() OVER (PARTITION BY partner_id ORDER BY created_at DESC, record_id DESC) = 1)
SELECT p.record_id AS partner_id, nullif(trim(p.partner_name), '') AS partner_name, a.conversion_stage AS agreement_stage,
  coalesce(a.conversion_stage = 'converted', false) AS converted, m.mou_status, m.mou_start_date, m.mou_end_date
FROM {{crm:partners:partner_name, city_id, is_removed}} p
LEFT JOIN agreement a ON p.record_id = a.partner_id LEFT JOIN mou m ON p.record_id = m.partner_id
WHERE p.is_removed IS FALSE
