SELECT scheduled_class_id, academic_year_id, school_id, cancelled, reasons FROM canc
WHERE EXISTS (SELECT 1 FROM sdates_all d
              WHERE d.scheduled_class_id = canc.scheduled_class_id AND d.academic_year_id = canc.academic_year_id)
