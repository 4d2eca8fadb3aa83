"""Parsers for the providers' date and timestamp formats.

Values parse to null unless they match the format exactly and are valid dates or times in the years 1 to 9999.
Timestamps are `timestamp_ntz` values in UTC, so results do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    find_in_set,
    format_string,
    lit,
    regexp_extract,
    substring,
    substring_index,
    timestamp_add,
    when,
)

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_UTC_OFFSET_PATTERN = "[+-](?:[01][0-9]|2[0-3]):[0-5][0-9]"
_MONTHS = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"

# Epoch milliseconds at the start of the year 1 and at the end of the year 9999.
_FIRST_MILLI = -62_135_596_800_000
_LAST_MILLI = 253_402_300_799_999


def _extract_full_match(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract a capture group if `pattern` matches all of `text`, otherwise return an empty string.

    Unlike a pattern anchored with `$`, this rejects a trailing newline.
    """
    return regexp_extract(text, rf"\A{pattern}\z", group)


def parse_day(text: Column | str) -> Column:
    """Parse a `yyyy-MM-dd` date."""
    return _extract_full_match(text, _DATE_PATTERN).try_cast("date")


def parse_moment(text: Column | str) -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss` timestamp."""
    return _extract_full_match(text, f"{_DATE_PATTERN} {_TIME_PATTERN}").try_cast(
        "timestamp_ntz"
    )


def parse_iso_moment(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp and convert it to UTC, truncated to the second.

    Accepts `yyyy-MM-ddTHH:mm:ss` with optional fractional seconds and an optional `Z`, `+HH:mm` or `-HH:mm` offset.
    """
    local_ts = _extract_full_match(
        text,
        rf"({_DATE_PATTERN}T{_TIME_PATTERN})(?:\.[0-9]+)?(?:Z|{_UTC_OFFSET_PATTERN})?",
        1,
    ).try_cast("timestamp_ntz")
    offset = regexp_extract(concat(text, lit("+00:00")), _UTC_OFFSET_PATTERN, 0).cast(
        "interval hour to minute"
    )
    utc_ts = local_ts - offset
    return when(F.year(utc_ts).between(1, 9999), utc_ts)


def parse_display_day(text: Column | str) -> Column:
    """Parse a date formatted like `Jan 5, 2024`."""
    month, day, year = (
        _extract_full_match(text, "([A-Za-z]{3}) ([0-9]{1,2}), ((?!0000)[0-9]{4})", n)
        for n in (1, 2, 3)
    )
    return format_string(
        "%s-%s-%s", year, find_in_set(month, lit(_MONTHS)), day
    ).try_cast("date")


def from_epoch_millis(millis: Column) -> Column:
    """Convert Unix epoch milliseconds to a UTC timestamp."""
    valid_millis = when(millis.between(_FIRST_MILLI, _LAST_MILLI), millis)
    return timestamp_add(
        "MILLISECOND", valid_millis, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def epoch_millis_in_year_range(
    millis: Column, first_year: int, last_year: int
) -> Column:
    """Check whether epoch milliseconds fall in the given UTC years.

    Uses a plain range comparison to allow Parquet predicate pushdown.
    """
    start, end = (
        expr(f"unix_date(make_date({year:d}, 1, 1)) * 86400000L")
        for year in (first_year, last_year + 1)
    )
    return (millis >= start) & (millis < end)


def timestamp_string_in_year_range(
    text: Column, first_year: int, last_year: int
) -> Column:
    """Check whether `text` is a valid `yyyy-MM-dd HH:mm:ss` timestamp in the given years.

    The range predicate is pushed down to Parquet scans.
    """
    in_range = text.between(
        f"{first_year:04d}-01-01 00:00:00", f"{last_year:04d}-12-31 23:59:59"
    )
    return in_range & parse_moment(text).isNotNull()


def clock_time(moment: Column) -> Column:
    """Format the time of day of a timestamp or date as `HH:mm:ss`."""
    return substring(moment.cast("timestamp_ntz").cast("string"), 12, 8)


def whole_hour(hour: Column) -> Column:
    """Extract the integer hour from a number or time string, e.g. 9 from '09:30:00'."""
    return substring_index(hour.cast("string"), ":", 1).try_cast("int")
