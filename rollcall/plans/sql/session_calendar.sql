SELECT d.scheduled_class_id, d.session_day, d.school_id, d.academic_year_id, h.session_day IS NOT NULL AS is_cancelled, h.reason
FROM sdates_all d
LEFT JOIN cal_hits h ON d.scheduled_class_id = h.scheduled_class_id AND d.academic_year_id = h.academic_year_id
                    AND d.school_id = h.school_id AND d.session_day = h.session_day
