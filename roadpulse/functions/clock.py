"""Clock-time parsing.

Feed times are local clock texts with a UTC offset written after them, such as
``2019-11-03T07:15:00-06:00`` or ``2019-11-03T07:15:00.000-05:00``.  The clock
that matters is the one written: the first 19 characters, read as a timestamp
without zone.  Offset and fraction are ignored, so the two readings of a
repeated autumn hour get the same clock minute, and the session time zone never
shifts a reading to another day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, then T or a space, then HH:mm:ss; every field two digits (four for the year).
CLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_time(text: Column | str) -> Column:
    """Clock time of a feed time text as ``timestamp_ntz``; NULL when unusable.

    A text is usable when its first 19 characters have the shape of
    CLOCK_PATTERN and name a real date and time.
    """
    head = F.substring(_col(text), 1, 19)
    return F.when(head.rlike(CLOCK_PATTERN), head.try_cast("timestamp_ntz"))


def reading_date(ts: Column | str) -> Column:
    """Calendar date of a clock time."""
    return F.to_date(_col(ts))


def minute_of_day(ts: Column | str) -> Column:
    """Minute of day, 0 to 1439; seconds are dropped."""
    t = _col(ts)
    return (F.hour(t) * 60 + F.minute(t)).cast("int")


def clock_offset(text: Column | str) -> Column:
    """The text after the 19-character clock, with a leading fraction removed.

    ``2019-11-03T01:30:00.000-05:00`` gives ``-05:00``; it tells the two
    readings of a repeated clock hour apart.
    """
    rest = F.substr(_col(text), F.lit(20))
    return F.regexp_replace(rest, r"^\.[0-9]*", "")
