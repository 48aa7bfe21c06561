"""Time parsing and formatting rules (session time zone, UTC in tests)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.functions.catalog import NUMBER_PATTERN

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Largest epoch millisecond value that still formats as a four-digit year.
MAX_EPOCH_MILLIS = 253402300799999


def event_time(text: Column) -> Column:
    """Parses 'yyyy-MM-dd HH:mm:ss' strictly; anything else is NULL."""
    return F.try_to_timestamp(text, F.lit(EVENT_TIME_FORMAT))


def event_day(text: Column) -> Column:
    """Calendar date of a play's ``datetimes`` text, NULL when it does not parse."""
    return F.to_date(event_time(text))


def format_event_time(ts: Column) -> Column:
    return F.date_format(ts, EVENT_TIME_FORMAT)


def epoch_millis_text(millis: Column) -> Column:
    """Epoch milliseconds to 'yyyy-MM-dd HH:mm:ss' in UTC, whatever the session's zone.

    Years outside 1 to 9999 have no such text and give NULL.
    """
    in_range = millis.between(-62135596800000, MAX_EPOCH_MILLIS)
    seconds = F.floor(F.when(in_range, millis) / 1000).cast("decimal(18,6)")
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return utc.cast("string")


def lenient_datetime_text(text: Column) -> Column:
    """Release-time text to 'yyyy-MM-dd HH:mm:ss', else ''.

    A value starting with y-M-d H:m:s (unpadded fields allowed, trailing text
    ignored) is read with overflow rolled forward, as a lenient calendar does:
    month 13 of 2020 is January 2021. Else a value that is wholly a number is
    epoch milliseconds (1.5E12 included).
    """
    pattern = r"^(\d{1,9})-(\d{1,9})-(\d{1,9}) (\d{1,9}):(\d{1,9}):(\d{1,9})"

    def part(i: int) -> Column:
        return F.regexp_extract(text, pattern, i).cast("int")

    matched = F.coalesce(text.rlike(pattern), F.lit(False))
    year = part(1)
    base = F.try_make_timestamp(
        F.when(matched & year.between(1, 9999), year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )
    rolled = base + F.make_interval(
        F.lit(0), part(2) - 1, F.lit(0), part(3) - 1, part(4), part(5), part(6).cast("decimal(18,6)")
    )
    from_fields = format_event_time(F.when(matched, rolled))
    is_number = F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))
    millis = F.when(is_number, text).try_cast("decimal(38,6)").try_cast("bigint")
    return F.coalesce(from_fields, epoch_millis_text(millis), F.lit(""))
