SELECT school_id, academic_year_id, sections, slots, scheduled_classes, volunteers, children, children_with_mentor,
       children - children_with_mentor AS children_without_mentor
FROM cov
