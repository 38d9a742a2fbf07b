, nodes AS (
  SELECT TRY_CAST(trim(worknode_id) AS BIGINT) AS node, min(TRY_CAST(trim(chapter_id) AS BIGINT)) AS school_id
  FROM chapter_sheet WHERE trim(engine) = 'E2'
    AND TRY_CAST(trim(chapter_id) AS BIGINT) IN (SELECT record_id FROM crm_records WHERE entity = 'partners') GROUP BY 1),
rec AS (
  SELECT r.school_volunteer_id, coalesce(s.partner_id, n.school_id) AS school_id, v.volunteer_id,
         nullif(trim(r.academic_year), '') AS named, r.is_active, r.is_removed, r.created_date
  FROM (SELECT * FROM recruits QUALIFY row_number() OVER (PARTITION BY school_volunteer_id ORDER BY modified_date DESC, _airbyte_extracted_at DESC, _id DESC, {{ties:recruits}}) = 1) r
  LEFT JOIN sch_m s ON r.school_id = s._id LEFT JOIN nodes n ON r.worknode_id = n.node JOIN vol_e v ON r.volunteer_id = v.volunteer_uid
  WHERE coalesce(s.partner_id, n.school_id) IS NOT NULL AND v.volunteer_id IS NOT NULL),
standing AS (SELECT school_id, count(*) AS n FROM rec WHERE is_active IS TRUE AND is_removed IS FALSE GROUP BY 1),
choice AS (
  SELECT r.school_volunteer_id, y.school_year_id, y.modified_date,
    CASE WHEN r.named IS NOT NULL THEN CASE WHEN a.year_label = r.named THEN 1 END
         WHEN r.is_active IS TRUE AND r.is_removed IS FALSE AND t.n = 1 AND y.is_active IS TRUE AND y.is_removed IS FALSE THEN 2
         WHEN a.year_label = '2026-2027' AND y.is_active IS TRUE AND y.is_removed IS FALSE AND y.created_date <= r.created_date THEN 3
         WHEN a.year_label = '2025-2026' THEN 4 END AS rule
  FROM rec r JOIN sy_e y ON r.school_id = y.school_id LEFT JOIN years_b a ON y.academic_year_id = a.academic_year_id
  LEFT JOIN standing t ON r.school_id = t.school_id)
SELECT r.school_volunteer_id, r.school_id, r.volunteer_id, c.school_year_id, r.is_active, r.is_removed, r.created_date AS created_at
FROM rec r LEFT JOIN (
  SELECT * FROM choice WHERE rule IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY school_volunteer_id ORDER BY rule, modified_date DESC, school_year_id DESC) = 1) c
ON r.school_volunteer_id IS NOT DISTINCT FROM c.school_volunteer_id
