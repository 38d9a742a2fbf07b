, conv AS (SELECT partner_id AS school_id FROM sch_l WHERE converted IS TRUE AND is_removed IS FALSE),
lcls AS (
  SELECT c.scheduled_class_id, c.section_id, x.school_id FROM cls_e c LEFT JOIN sec_e x ON c.section_id = x.section_id
  WHERE c.is_removed IS FALSE),
sec_stats AS (
  SELECT x.school_id,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM lcls c WHERE c.section_id = x.section_id)) AS scheduled_sections,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM lcls c WHERE c.section_id = x.section_id)) AS unscheduled_sections
  FROM live_sec x GROUP BY 1),
vol_per AS (
  SELECT c.school_id, c.scheduled_class_id,
    (SELECT count(DISTINCT t.volunteer_uid) FROM st_e t WHERE t.scheduled_class_id = c.scheduled_class_id
       AND t.is_removed IS FALSE AND t.is_active IS TRUE) AS n
  FROM lcls c),
cls_stats AS (SELECT school_id, count(*) FILTER (WHERE n = 1) AS c1, count(*) FILTER (WHERE n = 2) AS c2 FROM vol_per GROUP BY 1),
ideal AS (
  SELECT x.school_id, 2 * count(DISTINCT x.section_id) AS ideal_classes FROM live_sec x
  WHERE EXISTS (SELECT 1 FROM enr_e e JOIN ch_e k ON e.child_id = k.child_id AND k.is_removed IS FALSE
                WHERE e.is_removed IS FALSE AND e.section_id = x.section_id)
  GROUP BY 1),
mins AS (SELECT school_id, avg((epoch_us(end_time) - epoch_us(start_time)) / 60000000.0) AS m FROM slot_e WHERE is_removed IS FALSE GROUP BY 1)
SELECT v.school_id, coalesce(s.scheduled_sections, 0) AS scheduled_sections, coalesce(s.unscheduled_sections, 0) AS unscheduled_sections,
  coalesce(c.c1, 0) AS classes_1_volunteer, coalesce(c.c2, 0) AS classes_2_volunteers, coalesce(i.ideal_classes, 0) AS ideal_classes,
  m.m AS mean_slot_minutes
FROM conv v LEFT JOIN sec_stats s USING (school_id) LEFT JOIN cls_stats c USING (school_id) LEFT JOIN ideal i USING (school_id)
LEFT JOIN mins m USING (school_id)
