SELECT school_id, academic_year_id, planned, happened, original, substitute, cancelled,
  greatest(planned - happened - cancelled, 0) AS absent,
  CASE WHEN planned = 0 THEN NULL ELSE CAST(((2 * happened * 10000 + planned) // (2 * planned)) AS DOUBLE) / 100 END AS happened_pct,
  CASE WHEN planned = 0 THEN NULL ELSE CAST(((2 * cancelled * 10000 + planned) // (2 * planned)) AS DOUBLE) / 100 END AS cancelled_pct,
  CASE WHEN happened = 0 THEN NULL ELSE CAST(((2 * original * 10000 + happened) // (2 * happened)) AS DOUBLE) / 100 END AS original_pct,
  CASE WHEN happened = 0 THEN NULL ELSE CAST(((2 * substitute * 10000 + happened) // (2 * happened)) AS DOUBLE) / 100 END AS substitute_pct
FROM ss
