, paid AS (
  SELECT fundraiser_id, payment_date, CAST(coalesce(donation_amount, 0) AS DECIMAL(18, 2)) + CAST(coalesce(tip_amount, 0) AS DECIMAL(18, 2)) AS total
  FROM {{crm:donations:gateway_subscription_id, fundraiser_id, campaign_name, payment_status, donation_amount, tip_amount, payment_date}}
  WHERE upper(trim(payment_status)) IN ('PAID', 'PAYMENT_STATUS.PAID') AND fundraiser_id IS NOT NULL),
sums AS (SELECT fundraiser_id, min(payment_date) AS first_donation, count(*) AS donations, sum(total) AS raised FROM paid GROUP BY 1),
recruited AS (SELECT DISTINCT v.volunteer_id FROM rec_l r JOIN vol_e v ON r.volunteer_id = v.volunteer_uid WHERE r.is_removed IS FALSE)
SELECT coalesce(s.fundraiser_id, r.volunteer_id) AS user_id, trim(u.user_display_name) AS name, r.volunteer_id IS NOT NULL AS is_recruit,
       first_donation, coalesce(donations, 0) AS donations, coalesce(raised, 0) AS raised, coalesce(raised, 0) >= 500 AS reached
FROM sums s FULL JOIN recruited r ON s.fundraiser_id = r.volunteer_id LEFT JOIN usr_l u ON coalesce(s.fundraiser_id, r.volunteer_id) = u.user_id_number
