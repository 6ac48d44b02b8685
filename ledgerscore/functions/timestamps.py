"""Zone-less timestamp construction from epoch seconds and from event-time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest absolute epoch-second value accepted; larger values (such as milliseconds) are invalid.
MAX_EPOCH_SECONDS = 9223372036



def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")

# Calendar date-time text: date, optional time with up to six fraction digits, optional zone.
_DATETIME_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?$"
)


def epoch_to_ts(seconds: Column | str) -> Column:
    """Epoch seconds to a zone-less timestamp showing the UTC wall clock.

    Null or out-of-range input (absolute value above MAX_EPOCH_SECONDS) gives null. The
    result never depends on the session time zone.
    """
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    s = s.cast("bigint")
    ok = s.isNotNull() & (F.abs(s) <= F.lit(MAX_EPOCH_SECONDS))
    interval = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), s.cast("decimal(18,6)"))
    return F.when(ok, _epoch() + interval)


def decimal_epoch_to_ts(seconds: Column) -> Column:
    """Epoch seconds with a fraction to a zone-less timestamp, in the range of epoch_to_ts."""
    return F.when(F.abs(seconds) <= F.lit(float(MAX_EPOCH_SECONDS)), _epoch() + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), seconds.try_cast("decimal(18,6)")))


def parse_text_ts(text: Column | str) -> Column:
    """Parse event-time text into a zone-less UTC timestamp; unreadable text gives null.

    Accepted forms, after trimming blanks: ASCII digits with an optional leading minus (epoch
    seconds, as epoch_to_ts); or YYYY-MM-DD optionally followed by a blank or 'T' and HH:MM:SS,
    an optional fraction of up to six digits and an optional 'Z' or +hh:mm / -hh:mm offset. An
    offset is converted to UTC (wall clock minus offset); text without one is taken as UTC.
    Impossible calendar values (month 13, day 45, hour 25, second 60) give null.
    """
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    digits = t.rlike(r"^-?[0-9]+$")
    epoch = epoch_to_ts(F.when(digits, t).try_cast("bigint"))

    def part(i: int) -> Column:
        return F.regexp_extract(t, _DATETIME_PATTERN, i)

    matched = t.rlike(_DATETIME_PATTERN)
    year, month, day = part(1).cast("int"), part(2).cast("int"), part(3).cast("int")
    has_time = part(4) != F.lit("")
    hour = F.when(has_time, part(4).cast("int")).otherwise(F.lit(0))
    minute = F.when(has_time, part(5).cast("int")).otherwise(F.lit(0))
    second_whole = F.when(has_time, part(6).cast("int")).otherwise(F.lit(0))
    fraction = F.when(part(7) != F.lit(""), part(7)).otherwise(F.lit(""))
    seconds = F.concat(second_whole.cast("string"), fraction).cast("decimal(8,6)")
    in_range = (hour <= 23) & (minute <= 59) & (second_whole <= 59)
    wall = F.try_make_timestamp_ntz(year, month, day, hour, minute, seconds)
    zone = part(8)
    sign = F.when(F.substring(zone, 1, 1) == F.lit("-"), F.lit(-1)).otherwise(F.lit(1))
    off_h = F.when(F.length(zone) == 6, F.substring(zone, 2, 2).cast("int")).otherwise(F.lit(0))
    off_m = F.when(F.length(zone) == 6, F.substring(zone, 5, 2).cast("int")).otherwise(F.lit(0))
    offset = F.make_dt_interval(F.lit(0), sign * off_h, sign * off_m, F.lit(0).cast("decimal(18,6)"))
    calendar = F.when(matched & in_range, wall - offset)
    return F.when(digits, epoch).otherwise(calendar)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact seconds from earlier to later as a double, without any time-zone conversion."""
    return (later - earlier).cast("decimal(24,6)").cast("double")
