, mous AS (
  SELECT *, lead(mou_status) OVER w AS before_status, lead(mou_end_date) OVER w AS before_end, row_number() OVER w AS place
  FROM {{crm:mous:partner_id, mou_status, mou_start_date, mou_end_date}}
  WINDOW w AS (PARTITION BY partner_id ORDER BY created_at DESC, record_id DESC)),
classed AS (
  SELECT *, CASE WHEN mou_status = 'active' THEN if(coalesce(before_status IN ('active', 'expired'), false), 'renewed', 'active')
                 WHEN mou_status = 'expired' THEN if(coalesce(before_status IN ('active', 'expired'), false), 'not renewed', 'formerly active') END AS renewal
  FROM mous WHERE place = 1)
SELECT p.record_id AS partner_id, nullif(trim(p.partner_name), '') AS partner_name, renewal, mou_start_date, mou_end_date,
       before_status AS previous_mou_status, before_end AS previous_mou_end_date
FROM {{crm:partners:partner_name, city_id, is_removed}} p JOIN classed c ON p.record_id = c.partner_id
WHERE p.is_removed IS FALSE AND renewal IS NOT NULL
