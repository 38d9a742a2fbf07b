SELECT school_id, academic_year_id, g.metric_group, g.category,
  CASE g.category
    WHEN 'happened' THEN happened WHEN 'cancelled' THEN cancelled WHEN 'absent' THEN absent
    WHEN 'Healthy' THEN CASE g.metric_group WHEN 'volunteer_band' THEN vol_healthy ELSE child_healthy END
    WHEN 'At Risk' THEN CASE g.metric_group WHEN 'volunteer_band' THEN vol_at_risk ELSE child_at_risk END
    WHEN 'Unhealthy' THEN CASE g.metric_group WHEN 'volunteer_band' THEN vol_unhealthy ELSE child_unhealthy END
    WHEN 'No Sessions Yet' THEN CASE g.metric_group WHEN 'volunteer_band' THEN vol_no_sessions ELSE child_no_sessions END
  END AS count
FROM dash, (VALUES ('sessions', 'happened'), ('sessions', 'cancelled'), ('sessions', 'absent'),
                   ('volunteer_band', 'Healthy'), ('volunteer_band', 'At Risk'), ('volunteer_band', 'Unhealthy'), ('volunteer_band', 'No Sessions Yet'),
                   ('child_band', 'Healthy'), ('child_band', 'At Risk'), ('child_band', 'Unhealthy'), ('child_band', 'No Sessions Yet')) g(metric_group, category)
