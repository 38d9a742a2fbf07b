SELECT slot_id, school_id, weekday, start_time, end_time,
       (epoch_us(end_time) - epoch_us(start_time)) / 60000000.0 AS minutes
FROM slot_e WHERE is_removed IS FALSE
