"""Column expressions used across the warehouse jobs."""

from rollcall.functions.text import (blank_to_null, clean_text, recode_prefix,
                                     strip_prefix, strip_ws, text_flag)
from rollcall.functions.dates import (count_recurrences, local_date,
                                      local_time_of_day, local_weekday,
                                      local_wall_clock, snap_to_weekday,
                                      utc_day, utc_wall_clock, week_start,
                                      weekday_number, year_bounds)
from rollcall.functions.keys import surrogate_key
from rollcall.functions.values import (array_from_text, bucketize, cast_guarded,
                                       first_available, full_name, to_flag, ts_epoch_or_iso,
                                       ts_multi_format)

__all__ = [
    "blank_to_null", "clean_text", "recode_prefix", "strip_prefix", "strip_ws", "text_flag",
    "count_recurrences", "local_date", "local_time_of_day", "local_weekday",
    "local_wall_clock", "snap_to_weekday", "utc_day", "utc_wall_clock",
    "week_start", "weekday_number", "year_bounds",
     "surrogate_key",
    "array_from_text", "bucketize", "cast_guarded", "first_available", "full_name", "to_flag",
    "ts_epoch_or_iso", "ts_multi_format",
]
