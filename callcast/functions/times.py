"""Timestamp parsing, time zone conversion and durations.

A wall-clock time is a ``timestamp_ntz`` and an instant is a ``timestamp``. Instants are floored to whole
seconds. All expressions are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    dayname,
    expr,
    floor,
    from_utc_timestamp,
    regexp_replace,
    substring_index,
    timestamp_seconds,
    to_utc_timestamp,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.types import DataType, StringType, TimestampType

from callcast.functions.zones import usable_zone

DAY_SECONDS = 86_400
WEEK_SECONDS = 7 * DAY_SECONDS

# Sunday comes first so that models use it as the reference level.
WEEKDAYS = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")

_SECONDS_FROM_YEAR_1_TO_1970 = 62_135_596_800
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_MINUTE = r"([01][0-9]|2[0-3]):[0-5][0-9]"
PLAIN_TIME_TEXT = rf"\A{_DATE}( {_MINUTE}:[0-5][0-9])?\z"
_ISO_TIME = rf"[ T]{_MINUTE}(:[0-5][0-9](\.[0-9]+)?)?"
ISO_TIME_TEXT = rf"\A{_DATE}({_ISO_TIME})?\z"
_ISO_INSTANT_TEXT = rf"\A{_DATE}{_ISO_TIME}(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)\z"


def _add_to_epoch(amount: Column, unit: str) -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + amount * expr(
        f"INTERVAL 1 {unit}"
    )


def parse_wall_clock(text: Column, pattern: str = PLAIN_TIME_TEXT) -> Column:
    """Parse a string as a wall-clock time. Return null unless it fully matches ``pattern`` and is a valid date."""
    return when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def as_wall_clock(
    value: Column, data_type: DataType, zone: str | Column = "UTC"
) -> Column:
    """Convert a stored value to a wall-clock time. Timezone-aware timestamps are converted to UTC.

    Strings are parsed as ISO 8601, giving null if invalid. Those with an offset are converted to ``zone``.
    """
    if isinstance(data_type, StringType):
        # Spark only parses an offset if the time includes seconds.
        instant = regexp_replace(value, r"\A(.{16})([Z+-])", "$1:00$2").try_cast(
            "timestamp_ltz"
        )
        local_ts = as_wall_clock(from_utc_timestamp(instant, zone), TimestampType())
        return coalesce(
            parse_wall_clock(value, ISO_TIME_TEXT),
            when(value.rlike(_ISO_INSTANT_TEXT), local_ts),
        )
    if isinstance(data_type, TimestampType):
        return _add_to_epoch(unix_micros(value), "MICROSECOND")
    return value.cast("timestamp_ntz")


def wall_seconds(wall_clock: Column) -> Column:
    """Convert a wall-clock time, interpreted as UTC, to Unix seconds, rounded down."""
    # Casting an interval truncates towards zero; counting from year 1 ensures pre-1970 times also round down.
    since_year_1 = wall_clock - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return since_year_1.cast("long") - _SECONDS_FROM_YEAR_1_TO_1970


def to_epoch_seconds(instant: Column) -> Column:
    """Convert an instant to Unix seconds, rounded down."""
    return unix_seconds(instant)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix seconds to an instant."""
    return timestamp_seconds(seconds)


def parse_in_zone(wall_clock: Column, zone: str | Column) -> Column:
    """Convert a wall-clock time in ``zone`` to an instant.

    Nonexistent and ambiguous times (e.g. DST gaps and overlaps) use the offset in effect before the transition.
    """
    # Unlike convert_timezone, this resolves a constant zone once rather than for every row.
    return to_utc_timestamp(from_epoch_seconds(wall_seconds(wall_clock)), zone)


def parse_in_row_zone(wall_clock: Column, zone_col: str) -> Column:
    """Apply ``parse_in_zone`` with each row's time zone. Return null if the zone is not a valid IANA name."""
    return parse_in_zone(wall_clock, usable_zone(zone_col))


def wall_clock_in(instant: Column, zone: str | Column) -> Column:
    """Convert an instant to the wall-clock time in ``zone``."""
    return _add_to_epoch(to_epoch_seconds(from_utc_timestamp(instant, zone)), "SECOND")


def _utc_offset(epoch_seconds: Column, zone: str | Column) -> Column:
    return (
        to_epoch_seconds(from_utc_timestamp(from_epoch_seconds(epoch_seconds), zone))
        - epoch_seconds
    )


def is_skipped(wall_clock: Column, zone: str | Column) -> Column:
    """Check whether a wall-clock time is nonexistent in ``zone``, e.g. in a DST gap."""
    epoch_seconds = to_epoch_seconds(parse_in_zone(wall_clock, zone))
    return epoch_seconds + _utc_offset(epoch_seconds, zone) != wall_seconds(wall_clock)


def is_repeated(wall_clock: Column, zone: str | Column) -> Column:
    """Check whether a wall-clock time is ambiguous in ``zone``, e.g. in a DST overlap."""
    local_seconds = wall_seconds(wall_clock)
    earlier_epoch = to_epoch_seconds(parse_in_zone(wall_clock, zone))
    later_epoch = local_seconds - _utc_offset(earlier_epoch + DAY_SECONDS, zone)
    return (later_epoch > earlier_epoch) & (
        later_epoch + _utc_offset(later_epoch, zone) == local_seconds
    )


def elapsed_since(event_time: Column, reference_time: Column) -> Column:
    """Return the signed seconds from ``event_time`` to ``reference_time``, both instants."""
    return to_epoch_seconds(reference_time) - to_epoch_seconds(event_time)


def time_until(event_time: Column, reference_time: Column) -> Column:
    """Return the signed seconds from ``reference_time`` to ``event_time``, both instants."""
    return elapsed_since(reference_time, event_time)


def whole_weeks(seconds: Column) -> Column:
    """Convert a duration in seconds to weeks, rounded down."""
    return floor(seconds / WEEK_SECONDS)


def weekday_label(wall_clock: Column) -> Column:
    """Return the three-letter English weekday name, one of ``WEEKDAYS``."""
    return dayname(wall_clock.cast("date"))


def month_label(wall_clock: Column) -> Column:
    """Format the month as ``YYYY-MM``."""
    return substring_index(wall_clock.cast("date").cast("string"), "-", 2)


def hour_start(wall_clock: Column) -> Column:
    """Truncate a wall-clock time to the hour."""
    return _add_to_epoch(floor(wall_seconds(wall_clock) / 3600), "HOUR")


def week_start(wall_clock: Column) -> Column:
    """Return the Monday on or before the date."""
    return trunc(wall_clock.cast("date"), "week")
