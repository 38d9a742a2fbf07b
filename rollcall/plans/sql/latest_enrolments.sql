SELECT link_uid, link_id, child_id, section_id, is_active, is_removed, CAST(timezone('UTC', created_date) AS DATE) AS created_day FROM enr_e
