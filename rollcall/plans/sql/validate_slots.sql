, s AS (
  SELECT l.slot_id, l.day_of_week, l.start_time, l.end_time, y.school_academic_year_id AS sy_id,
         count(*) OVER (PARTITION BY l.school_academic_year_id, l.slot_name) AS same_name
  FROM slot_l l LEFT JOIN sy_m y ON l.school_academic_year_id = y._id),
m AS (
  SELECT slot_id, list_sort(list_filter([
      CASE WHEN trim(day_of_week) IS NULL OR trim(day_of_week) NOT IN ('Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday') THEN 'bad weekday' END,
      CASE WHEN end_time IS NULL THEN 'no end time' END,
      CASE WHEN end_time <= start_time THEN 'end before start' END,
      CASE WHEN sy_id IS NULL THEN 'unknown school year' END,
      CASE WHEN same_name > 1 THEN 'duplicate name' END], lambda x: x IS NOT NULL)) AS msgs
  FROM s)
SELECT slot_id, CASE WHEN len(msgs) > 0 THEN array_to_string(msgs, '; ') END AS issues, CAST(len(msgs) AS INTEGER) AS n_issues, len(msgs) = 0 AS is_valid FROM m
