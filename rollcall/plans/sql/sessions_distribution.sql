SELECT school_id, academic_year_id, o.outcome,
  CASE o.outcome WHEN 'Conducted' THEN happened WHEN 'Cancelled' THEN cancelled ELSE greatest(planned - happened - cancelled, 0) END AS sessions
FROM ss, (VALUES ('Conducted'), ('Cancelled'), ('Absent')) o(outcome)
