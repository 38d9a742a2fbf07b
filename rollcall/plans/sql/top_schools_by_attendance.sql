, present AS (
  SELECT school_id, count(DISTINCT (child_id, CAST(session_start AS DATE))) AS present FROM csubs
  WHERE attended IS TRUE AND CAST(session_start AS DATE) BETWEEN DATE '2025-07-15' AND DATE '2026-04-30'
  GROUP BY 1),
ranked AS (SELECT *, dense_rank() OVER (ORDER BY present DESC) AS rank FROM present)
SELECT r.school_id, regexp_replace(s.partner_name, '^\s+|\s+$', '', 'g') AS school_name, r.present, r.rank
FROM ranked r LEFT JOIN sch_l s ON r.school_id = s.partner_id WHERE r.rank <= 3
