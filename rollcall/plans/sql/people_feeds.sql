SELECT volunteer_id, display_name, role, user_login, phone FROM vol_e
WHERE is_active IS TRUE AND role IN ('CO', 'CHO', 'VOLUNTEER')
