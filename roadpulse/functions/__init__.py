"""Column expressions: clock parsing, minute of day, delay arithmetic."""

from roadpulse.functions.clock import clock_time, minute_of_day, reading_date, clock_offset
from roadpulse.functions.delay import delay_hours, floor_at_zero, is_slow

__all__ = [
    "clock_time",
    "minute_of_day",
    "reading_date",
    "clock_offset",
    "delay_hours",
    "floor_at_zero",
    "is_slow",
]
