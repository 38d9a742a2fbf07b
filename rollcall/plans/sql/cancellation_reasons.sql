SELECT school_id, academic_year_id, reason, count(*) AS cancelled FROM cal_hits GROUP BY ALL
