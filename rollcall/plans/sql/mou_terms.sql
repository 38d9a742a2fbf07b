, m AS (SELECT partner_id AS school_id, CAST(timezone('UTC', mou_start_date) AS DATE) AS mou_start,
               CAST(timezone('UTC', mou_end_date) AS DATE) AS mou_end FROM sch_l)
SELECT school_id, mou_start, mou_end, datediff('day', mou_start, mou_end) AS duration_days,
  CASE WHEN datediff('day', (SELECT as_of FROM params), mou_end) > 0 THEN datediff('day', (SELECT as_of FROM params), mou_end) ELSE 0 END AS days_to_expiry,
  coalesce(mou_start <= (SELECT as_of FROM params) AND (SELECT as_of FROM params) <= mou_end, false) AS in_force
FROM m
