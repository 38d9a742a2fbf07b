, apps AS (
  SELECT user_id, lower(trim(code_of_conduct)) IN ('true', 'yes', '1') AND lower(trim(child_protection)) IN ('true', 'yes', '1') AS signed
  FROM {{crm:applications:user_id, applied_at, code_of_conduct, child_protection}} WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY applied_at DESC NULLS LAST, record_id DESC) = 1),
signers AS (SELECT user_id FROM apps WHERE signed),
recruits_e AS (SELECT m.partner_id AS school_id, v.volunteer_id FROM rec_l r JOIN sch_m m ON r.school_id = m._id LEFT JOIN vol_e v ON r.volunteer_id = v.volunteer_uid WHERE r.is_removed IS FALSE),
assigned_e AS (
  SELECT DISTINCT y.school_id, v.volunteer_id
  FROM st_e t JOIN cls_e c ON t.scheduled_class_id = c.scheduled_class_id AND c.is_removed IS FALSE
  JOIN sec_e x ON c.section_id = x.section_id JOIN sy_e y ON x.school_year_id = y.school_year_id JOIN vol_e v ON t.volunteer_uid = v.volunteer_uid
  WHERE t.is_removed IS FALSE),
needed AS (
  SELECT x.school_id, count(DISTINCT c.slot_id) AS slots, count(DISTINCT c.scheduled_class_id) AS classes
  FROM cls_e c JOIN sec_e x ON c.section_id = x.section_id WHERE c.is_removed IS FALSE AND c.is_active IS TRUE GROUP BY 1),
rows_e AS (
  SELECT row_id, nullif(trim(COLUMNS(lambda c: c IN ('city_name', 'state', 'co_id', 'chapter_id', 'chapter_name', 'worknode_id', 'cho_id', 'chapter_status', 'sourcing_campaign_code'))), ''),
         TRY_CAST(trim(chapter_id) AS BIGINT) AS school
  FROM chapter_sheet WHERE upper(trim(engine)) = 'E2'),
counted AS (
  SELECT e.* EXCLUDE (school), coalesce(k.active_children, 0) AS active_children, coalesce(n.slots, 0) AS slots, coalesce(n.classes, 0) AS classes,
    (SELECT count(*) FROM recruits_e r WHERE r.school_id = e.school) AS recruited,
    (SELECT count(volunteer_id) FROM assigned_e a WHERE a.school_id = e.school) AS assigned,
    (SELECT count(DISTINCT volunteer_id) FROM recruits_e r WHERE r.school_id = e.school AND volunteer_id IN (SELECT user_id FROM signers)) AS signed,
    (SELECT count(DISTINCT volunteer_id) FROM assigned_e a WHERE a.school_id = e.school AND volunteer_id IN (SELECT user_id FROM signers)) AS signed_assigned
  FROM rows_e e LEFT JOIN child_counts k ON e.school = k.school_id LEFT JOIN needed n ON e.school = n.school_id)
SELECT *, slots * classes * 2 AS target, greatest(slots * classes * 2 - recruited, 0) AS live_target,
       slots * classes * 6 AS sourcing_target, greatest(slots * classes * 2 - recruited, 0) * 3 AS live_sourcing_target
FROM counted
