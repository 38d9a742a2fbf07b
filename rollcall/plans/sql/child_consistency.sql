, r AS (
  SELECT *, CASE WHEN happened = 0 THEN NULL ELSE CAST(((2 * attended * 1000 + happened) // (2 * happened)) AS DOUBLE) / 10 END AS rate
  FROM ccons)
SELECT child_id, school_id, academic_year_id, happened, attended, rate, attended * 2 AS hours,
  CASE WHEN happened = 0 THEN 'No Sessions Yet' WHEN rate >= 90 THEN 'Healthy' WHEN rate >= 75 THEN 'At Risk' ELSE 'Unhealthy' END AS band
FROM r
