SELECT volunteer_uid, volunteer_id, display_name, role, phone, is_active FROM vol_e
