"""Calendar helpers as column expressions over zone-free timestamps.

Timestamps are ``TIMESTAMP_NTZ`` (wall-clock, no zone), so every result is
the same whatever the session time zone. Weeks start on Monday and week 1
is the week holding 1 January, which is what Chinese and US calendars use;
this is not ISO week numbering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit letters a shift accepts; any other letter shifts by days.
SHIFT_UNITS = {"s": "SECOND", "min": "MINUTE", "h": "HOUR", "d": "DAY", "mon": "MONTH"}


def parse_times(text: Column, patterns: Sequence[str]) -> Column:
    """First pattern that parses the whole text strictly; null when none does.

    ``try_to_timestamp`` decides whether a pattern fits (it never fails on
    bad text); only fitting text is then read as a zone-free wall-clock time,
    so the result does not depend on the session time zone.
    """
    return F.coalesce(*[F.when(F.try_to_timestamp(text, F.lit(p)).isNotNull(),
                               F.to_timestamp_ntz(text, F.lit(p))) for p in patterns])


# Pattern letters rendered from the timestamp's own fields, and their widths.
_FIELDS = {"yyyy": 4, "MM": 2, "dd": 2, "HH": 2, "mm": 2, "ss": 2, "SSS": 3}


def _field(ts: Column, token: str) -> Column:
    seconds = F.date_part(F.lit("SECOND"), ts)
    value = {
        "yyyy": F.year(ts), "MM": F.month(ts), "dd": F.dayofmonth(ts), "HH": F.hour(ts),
        "mm": F.minute(ts), "ss": F.floor(seconds),
        "SSS": F.floor((seconds - F.floor(seconds)) * 1000),
    }[token]
    return F.lpad(value.cast("string"), _FIELDS[token], "0")


def format_times(ts: Column, pattern: str) -> Column:
    """Render a zone-free timestamp with a pattern of yyyy, MM, dd, HH, mm, ss, SSS.

    The fields are read from the wall-clock value itself, so a time that a
    daylight-saving change skips in the session's zone is still rendered as
    stored; fractions are truncated. Other letters fall back to
    ``date_format``.
    """
    parts, i = [], 0
    while i < len(pattern):
        token = next((t for t in _FIELDS if pattern.startswith(t, i)), None)
        if token:
            parts.append(_field(ts, token))
            i += len(token)
        elif pattern[i].isalpha():
            return F.date_format(ts, pattern)
        else:
            parts.append(F.lit(pattern[i]))
            i += 1
    return F.when(ts.isNotNull(), F.concat(*parts))


def clock_seconds(clock: Column) -> Column:
    """``HH:mm`` or ``HH:mm:ss`` as seconds of the day; null for other text."""
    parts = F.split(clock, ":")
    secs = F.when(F.size(parts) == 3, parts[2].try_cast("int")).otherwise(F.lit(0))
    ok = clock.rlike(r"^[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?$")
    return F.when(ok, parts[0].try_cast("int") * 3600 + parts[1].try_cast("int") * 60 + secs)


def clock_duration(start: Column, end: Column) -> Column:
    """Seconds from one second of the day to another, plus 86,400 when ``end`` comes first."""
    return F.when(end < start, end - start + 86_400).otherwise(end - start)


def week_parts(d: Column) -> tuple[Column, Column, Column]:
    """(week_year, week, 'yyyy_ww') for the Monday-first week holding ``d``.

    The week belongs to the year of its Sunday, and is numbered from the
    week that holds 1 January of that year.
    """
    day = F.to_date(d)
    sunday = F.date_add(day, 6 - F.weekday(day))
    year = F.year(sunday)
    week = (F.floor((F.dayofyear(sunday) - 1) / 7) + 1).cast("int")
    key = F.concat(year.cast("string"), F.lit("_"), F.lpad(week.cast("string"), 2, "0"))
    return year, week, key


def day_start(ts: Column) -> Column:
    """Midnight of the timestamp's day."""
    return F.to_date(ts).cast("timestamp_ntz")


def day_end(ts: Column, millis: bool = False) -> Column:
    """23:59:59 (or 23:59:59.999) of the timestamp's day."""
    micros = 86_399_999_000 if millis else 86_399_000_000
    return F.timestamp_add("MICROSECOND", F.lit(micros), day_start(ts))


def month_days(ts: Column) -> Column:
    """Number of days in the timestamp's calendar month."""
    return F.dayofmonth(F.last_day(ts))


def shift_times(ts: Column, n: int, unit: str) -> Column:
    """``ts`` plus ``n`` units; months clamp the day to the month's end."""
    return F.timestamp_add(SHIFT_UNITS.get(unit, "DAY"), F.lit(n), ts)


def elapsed(start: Column, end: Column, unit: str) -> Column:
    """Whole ``unit``s from start to end, truncated toward zero."""
    return F.timestamp_diff(unit, start, end)


def calendar_days(start: Column, end: Column) -> Column:
    """Calendar dates from start to end counted inclusively.

    -1 when either side is null; null when end is before start.
    """
    days = F.datediff(F.to_date(end), F.to_date(start))
    return (F.when(start.isNull() | end.isNull(), F.lit(-1))
            .when(days < 0, F.lit(None)).otherwise(days + 1))


def minutes_up(start: Column, end: Column) -> Column:
    """Milliseconds from start to end divided by 60,000, rounded up."""
    return F.ceil(elapsed(start, end, "MILLISECOND") / F.lit(60_000.0)).cast("long")


def same_day(ts: Column, day: str) -> Column:
    """Whether ``ts`` falls on ``day`` (yyyy-MM-dd)."""
    return F.to_date(ts) == F.lit(day).cast("date")


def in_range(ts: Column, start: str | None, end: str | None) -> Column:
    """Inclusive range test where a missing bound is open; null ``ts`` gives null."""
    cond = F.when(ts.isNull(), F.lit(None).cast("boolean")).otherwise(F.lit(True))
    if start is not None:
        cond = cond & (ts >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (ts <= F.lit(end).cast("timestamp_ntz"))
    return cond


def next_periods(ts: Column, n: int = 1) -> dict[str, Column]:
    """Starts of the day, Monday week, month and year ``n`` periods after ``ts``."""
    day = F.to_date(ts)
    monday = F.date_sub(day, F.weekday(day))
    month = F.trunc(day, "month")
    year = F.trunc(day, "year")
    return {
        "next_day": F.date_add(day, n).cast("timestamp_ntz"),
        "next_week": F.date_add(monday, 7 * n).cast("timestamp_ntz"),
        "next_month": F.add_months(month, n).cast("timestamp_ntz"),
        "next_year": F.add_months(year, 12 * n).cast("timestamp_ntz"),
    }
