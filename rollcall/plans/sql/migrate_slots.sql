SELECT l.slot_id, s.partner_id AS school_id, y.school_academic_year_id AS school_year_id,
  coalesce(nullif(lower(trim(l.day_of_week)), ''), lower(dayname(timezone('Asia/Kolkata', l.start_time)))) AS weekday,
  strftime(timezone('Asia/Kolkata', l.start_time), '%H:%M:%S') AS start_time,
  strftime(timezone('Asia/Kolkata', l.end_time), '%H:%M:%S') AS end_time
FROM slot_l l LEFT JOIN sch_m s ON l.school_id = s._id LEFT JOIN sy_m y ON l.school_academic_year_id = y._id
