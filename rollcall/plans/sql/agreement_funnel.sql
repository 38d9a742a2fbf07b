SELECT record_id AS agreement_id, partner_id, conversion_stage, coalesce(conversion_stage = 'converted', false) AS converted,
  CAST(timezone('UTC', created_at) AS DATE) AS created_day, agreement_drop_date AS drop_day,
  datediff('day', CAST(timezone('UTC', created_at) AS DATE), agreement_drop_date) AS days_to_drop, non_conversion_reason
FROM {{crm:partner_agreements:partner_id, conversion_stage, agreement_drop_date, non_conversion_reason, is_removed}}
WHERE is_removed IS FALSE
