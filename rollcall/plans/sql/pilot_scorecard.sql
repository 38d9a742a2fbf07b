, weeks AS (SELECT * FROM (VALUES (1, DATE '2026-02-20', DATE '2026-02-28'), (2, DATE '2026-02-28', DATE '2026-03-06'),
                                   (3, DATE '2026-03-07', DATE '2026-03-13'), (4, DATE '2026-03-14', DATE '2026-03-20')) w(week_no, first_day, last_day)),
hit AS (
  SELECT c.school_id, c.child_id, CAST(c.session_start AS DATE) AS day, w.week_no
  FROM csubs c JOIN weeks w ON CAST(c.session_start AS DATE) BETWEEN w.first_day AND w.last_day
  WHERE c.attended IS TRUE),
per AS (
  SELECT school_id, count(*) AS entries, count(DISTINCT (week_no, day)) AS sessions_held,
         (SELECT avg(n) FROM (SELECT count(DISTINCT week_no) AS n FROM hit h2 WHERE h2.school_id = h.school_id GROUP BY child_id)) AS mean_weeks
  FROM hit h GROUP BY 1),
ranked AS (SELECT *, dense_rank() OVER (ORDER BY mean_weeks DESC) AS rk FROM per)
SELECT school_id, mean_weeks, sessions_held, entries / 4.0 AS entries_per_week, rk <= 3 AS is_top3 FROM ranked
