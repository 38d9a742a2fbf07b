SELECT r.child_removal_log_id AS removal_id, c.child_id, s.partner_id AS school_id, v.volunteer_id AS co_id,
  CASE r.removal_reason WHEN 'Inactive' THEN 'inactive' WHEN 'Transferred to another school' THEN 'transferred'
    WHEN 'Duplicate entry' THEN 'duplicate_entry' WHEN 'Added to wrong school/class by mistake' THEN 'wrong_school_class'
    WHEN 'Dropped out of school' THEN 'dropped_out' WHEN 'Child no longer interested in participating' THEN 'child_declined'
    ELSE 'other' END AS reason, r.is_removed, r.created_date AS removed_at
FROM (SELECT * FROM removals QUALIFY row_number() OVER (PARTITION BY child_removal_log_id ORDER BY modified_date DESC, _airbyte_extracted_at DESC, _id DESC, {{ties:removals}}) = 1) r
LEFT JOIN ch_m c ON r.child_id = c._id LEFT JOIN sch_m s ON r.school_id = s._id LEFT JOIN vol_e v ON r.co_id = v.volunteer_uid
