SELECT record_id AS meeting_id, partner_id, user_id, meeting_date,
  coalesce(follow_up_meeting_scheduled, false) OR follow_up_meeting_date IS NOT NULL AS has_follow_up,
  CASE WHEN follow_up_meeting_date >= meeting_date THEN datediff('day', meeting_date, follow_up_meeting_date) END AS gap_days
FROM {{crm:meetings:partner_id, user_id, meeting_date, follow_up_meeting_date, follow_up_meeting_scheduled}}
