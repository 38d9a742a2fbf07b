SELECT stint_id, volunteer_uid, scheduled_class_uid, is_active, CAST(timezone('UTC', created_date) AS DATE) AS created_day,
       datediff('day', CAST(timezone('UTC', created_date) AS DATE), (SELECT as_of FROM params)) AS days_assigned
FROM st_e WHERE is_removed IS FALSE
