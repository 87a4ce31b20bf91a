"""Date and hour parsing for the feeds' text timestamps, all as built-in expressions.

Timestamps in the feeds are wall-clock local time with no zone. They are parsed to
``TIMESTAMP_NTZ`` or straight to dates and hours, so no session time zone or daylight-saving rule
can move a reading to another hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citygrid.functions.text import col_of

_ISO_SECONDS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def day_from_us_date(c: str | Column) -> Column:
    """The date in the first ten characters, read as ``MM/dd/yyyy``; NULL when unreadable."""
    return F.try_to_date(F.substring(col_of(c), 1, 10), "MM/dd/yyyy")


def day_from_compact(c: str | Column) -> Column:
    """A ``yyyyMMdd`` date; NULL when unreadable."""
    return F.try_to_date(col_of(c), "yyyyMMdd")


def hour_from_compact_time(c: str | Column) -> Column:
    """Hour of an unpadded ``HHmm`` time such as ``51`` (00:51), ``951`` (09:51) or ``1451``.

    One or two digits give 0, three digits the first digit, four digits the first two (so ``2400``
    gives 24); empty, NULL, non-digit or longer text gives NULL.
    """
    c = col_of(c)
    digits = c.rlike(r"^[0-9]{1,4}$")
    return F.when(digits, (c.try_cast("int") / F.lit(100)).cast("int"))


def day_from_mixed(c: str | Column) -> Column:
    """The calendar date written at the start of ``c``.

    Accepts ``yyyy-MM-dd ...`` and unpadded or padded ``M/d/yyyy ...`` (the part before the first
    space); NULL when neither reads.
    """
    first = F.split_part(col_of(c), F.lit(" "), F.lit(1))
    return F.coalesce(F.try_to_date(first, "yyyy-MM-dd"),
                      F.try_to_date(first, "M/d/yyyy"))


def hour_from_clock(c: str | Column, seconds: bool) -> Column:
    """Hour of a 24-hour time, ``H:mm`` or with ``seconds`` ``HH:mm:ss``; NULL when it reads otherwise."""
    pattern = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$" if seconds else r"^([01]?[0-9]|2[0-3]):[0-5][0-9]$"
    return F.regexp_extract(col_of(c), pattern, 1).try_cast("int")


def hour_after_day(c: str | Column) -> Column:
    """Hour of the 24-hour time that follows a date and a space, with or without seconds."""
    return F.regexp_extract(col_of(c), r"^\S+ ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?$", 1).try_cast("int")


def hour_from_us_time(c: str | Column) -> Column:
    """Hour of ``MM/dd/yyyy hh:mm:ss AM``, where 12 AM is 0; NULL when the time does not read."""
    pattern = r"^.{10} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] ([AP]M)$"
    noon = F.when(F.regexp_extract(col_of(c), pattern, 2) == "PM", 12).otherwise(0)
    return F.regexp_extract(col_of(c), pattern, 1).try_cast("int") % 12 + noon


def is_iso_seconds(c: str | Column) -> Column:
    """True when the text is a valid ``yyyy-MM-dd HH:mm:ss`` wall-clock time."""
    c = col_of(c)
    return F.coalesce(c.rlike(_ISO_SECONDS) & c.try_cast("timestamp_ntz").isNotNull(), F.lit(False))


def iso_wallclock(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as ``TIMESTAMP_NTZ``; NULL when it does not read exactly."""
    c = col_of(c)
    return F.when(is_iso_seconds(c), c.try_cast("timestamp_ntz"))


def minute_number(ts: Column) -> Column:
    """Whole minutes since 1970-01-01 00:00 of a wall-clock timestamp, seconds dropped."""
    days = F.date_diff(F.to_date(ts), F.lit("1970-01-01").cast("date"))
    return days.cast("long") * 1440 + F.hour(ts) * 60 + F.minute(ts)


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from ``start`` to ``end`` after dropping each one's seconds; may be negative.

    ``23:00:50 -> 23:12:10`` is 12 and ``23:50 -> 00:10`` on the next day is 20.
    """
    return (minute_number(col_of(end)) - minute_number(col_of(start))).cast("double")


def wallclock_from_mixed(c: str | Column) -> Column:
    """``M/d/yyyy H:mm``, ``M/d/yyyy HH:mm:ss`` or ``yyyy-MM-dd HH:mm:ss`` text as ``TIMESTAMP_NTZ``.

    Fractions of a second are dropped; text of another form gives NULL.
    """
    c = col_of(c)
    us = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}:[0-9]{2}|[0-9]{2}:[0-9]{2}:[0-9]{2})$"
    month, day, year, clock = (F.regexp_extract(c, us, i) for i in (1, 2, 3, 4))
    padded = F.when(F.instr(clock, ":") == 2, F.concat(F.lit("0"), clock)).otherwise(clock)
    iso = r"^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})([.][0-9]+)?$"
    text = F.when(c.rlike(us), F.concat(year, F.lit("-"), F.lpad(month, 2, "0"), F.lit("-"), F.lpad(day, 2, "0"), F.lit(" "), padded))
    return F.coalesce(text, F.when(c.rlike(iso), F.regexp_extract(c, iso, 1))).try_cast("timestamp_ntz")
