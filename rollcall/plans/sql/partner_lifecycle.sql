, ever AS (SELECT partner_id, bool_or(coalesce(converted, false)) AS ever_converted FROM schools GROUP BY 1)
SELECT s.partner_id AS school_id, regexp_replace(s.partner_name, '^\s+|\s+$', '', 'g') AS school_name,
  CASE WHEN s.converted IS TRUE AND s.is_removed IS FALSE THEN 'ACTIVE'
       WHEN e.ever_converted THEN 'DROPPED_AFTER_CONVERSION' ELSE 'NOT_CONVERTED' END AS lifecycle,
  e.ever_converted,
  CAST(s.confirmed_child_count AS BIGINT) AS contracted_children,
  coalesce(k.active_children, 0) AS active_children, coalesce(k.dropped_children, 0) AS dropped_children,
  CASE WHEN s.confirmed_child_count = 0 OR s.confirmed_child_count IS NULL THEN NULL
       ELSE round(CAST(coalesce(k.active_children, 0) * 100 AS DECIMAL(38,0)) / s.confirmed_child_count, 1)::DOUBLE END AS fulfilment_pct
FROM sch_l s LEFT JOIN ever e ON e.partner_id = s.partner_id LEFT JOIN child_counts k ON k.school_id = s.partner_id
