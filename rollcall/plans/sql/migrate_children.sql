SELECT c.child_id, s.partner_id AS school_id, c.first_name, c.last_name,
  CASE WHEN lower(trim(c.gender)) IN ('male', 'm') THEN 'male' WHEN lower(trim(c.gender)) IN ('female', 'f') THEN 'female'
       WHEN coalesce(lower(trim(c.gender)), '') <> '' THEN 'other' END AS gender,
  CAST(timezone('Asia/Kolkata', c.dob) AS DATE) AS birth_date,
  CAST(timezone('Asia/Kolkata', c.date_of_enrollment) AS DATE) AS enrolment_date
FROM children c LEFT JOIN sch_m s ON c.school_id = s._id
