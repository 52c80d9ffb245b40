"""Timezone-naive timestamp arithmetic, and parsing and formatting for the services' date formats.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone,
which shifts timestamps that fall in a daylight-saving gap. These helpers avoid that shift.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_add,
    date_format,
    expr,
    hour,
    lit,
    make_dt_interval,
    regexp_replace,
    substring,
    substring_index,
    when,
)

_DOTTED_DATE_PATTERN = r"([0-9]{2})\.([0-9]{2})\.([0-9]{4})"
_ISO_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"

# Maps each date format used by the services to the regex that matches it.
WIRE_FORMAT_PATTERNS = {
    "dd.MM.yyyy": _DOTTED_DATE_PATTERN,
    "dd.MM.yyyy HH:mm:ss": f"{_DOTTED_DATE_PATTERN} {_TIME_PATTERN}",
    "yyyy-MM-dd": _ISO_DATE_PATTERN,
    "yyyy-MM-dd HH:mm:ss": f"{_ISO_DATE_PATTERN} {_TIME_PATTERN}",
    "yyyy-MM-dd HH:mm:ss.000": rf"{_ISO_DATE_PATTERN} {_TIME_PATTERN}\.000",
}


def at(timestamp: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. ``lit`` would apply the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def add_seconds(timestamp: Column, seconds: int) -> Column:
    return timestamp + expr(f"INTERVAL {seconds:d} SECONDS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("bigint")


def day_start(day: Column) -> Column:
    return day.cast("timestamp_ntz")


def next_midnight(day: Column) -> Column:
    return day_start(date_add(day, 1))


def hour_start(timestamp: Column) -> Column:
    return day_start(timestamp.cast("date")) + make_dt_interval(hours=hour(timestamp))


def _format_time_of_day(timestamp: Column) -> Column:
    return substring(substring_index(timestamp.cast("string"), " ", -1), 1, 8)


def format_work_date(day: Column) -> Column:
    """Format a date for the work-order service: ``dd.MM.yyyy``."""
    return date_format(day, "dd.MM.yyyy")


def format_work_timestamp(timestamp: Column) -> Column:
    """A time as the work-order service writes it: ``dd.MM.yyyy HH:mm:ss``."""
    return concat(
        format_work_date(timestamp.cast("date")),
        lit(" "),
        _format_time_of_day(timestamp),
    )


def format_learning_timestamp(timestamp: Column) -> Column:
    """A time as the learning service expects it: ``yyyy-MM-dd HH:mm:ss.000``."""
    return concat(
        timestamp.cast("date").cast("string"),
        lit(" "),
        _format_time_of_day(timestamp),
        lit(".000"),
    )


def parse_result_time(text: Column) -> Column:
    """A time in a briefing result, like ``2024-01-15T08:00:00``; anything else is null."""
    return when(
        text.rlike(rf"\A{_ISO_DATE_PATTERN}T{_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def detect_wire_format(text: Column) -> Column:
    """Return the wire format that ``text`` matches, or null if there is none."""
    return coalesce(
        *(
            when(text.rlike(rf"\A{pattern}\z"), name)
            for name, pattern in WIRE_FORMAT_PATTERNS.items()
        )
    )


def parse_wire_time(text: Column) -> Column:
    """Parse a timestamp in any wire format; null for unrecognized formats and invalid dates."""
    iso_text = regexp_replace(text, rf"\A{_DOTTED_DATE_PATTERN}", "$3-$2-$1")
    return when(
        detect_wire_format(text).isNotNull(), iso_text.try_cast("timestamp_ntz")
    )
