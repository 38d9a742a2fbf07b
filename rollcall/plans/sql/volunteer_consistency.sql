, r AS (
  SELECT *, expected - cancelled AS base,
    CASE WHEN expected - cancelled = 0 THEN NULL
         ELSE sign(original) * sign(expected - cancelled)
              * CAST(((2 * abs(original) * 1000 + abs(expected - cancelled)) // (2 * abs(expected - cancelled))) AS DOUBLE) / 10 END AS rate
  FROM vcons)
SELECT volunteer_id, school_id, academic_year_id, expected, cancelled, original, rate, original * 2 AS hours,
  CASE WHEN expected = 0 THEN 'No Sessions Yet' WHEN rate >= 90 THEN 'Healthy' WHEN rate >= 75 THEN 'At Risk' ELSE 'Unhealthy' END AS band
FROM r
