"""Date, date range and timestamp expressions, independent of the session time zone and the current time."""

from __future__ import annotations

from tallygate.functions.text import full_match

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_ISO_DATE_PATTERN = _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"
_DAY_FIRST_DATE_PATTERN = "[0-9]{2}/[0-9]{2}/" + _YEAR_PATTERN
_ZONED_TIMESTAMP_PATTERN = (
    _ISO_DATE_PATTERN + "T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:Z|[+-][0-9]{2}:[0-9]{2})"
)


def parse_iso_date(text: str) -> str:
    """Parse a date in strict yyyy-MM-dd format, returning null if invalid."""
    return f"CASE WHEN {full_match(text, _ISO_DATE_PATTERN)} THEN try_cast({text} AS date) END"


def parse_day_first_date(text: str) -> str:
    """Parse a date in strict dd/MM/yyyy format, returning null if invalid."""
    iso_date = f"concat_ws('-', substring({text}, 7, 4), substring({text}, 4, 2), substring({text}, 1, 2))"
    return f"CASE WHEN {full_match(text, _DAY_FIRST_DATE_PATTERN)} THEN try_cast({iso_date} AS date) END"


def parse_zoned_timestamp(text: str) -> str:
    """Parse yyyy-MM-ddTHH:mm:ss followed by Z or a UTC offset, returning null if invalid or missing the zone."""
    return f"CASE WHEN {full_match(text, _ZONED_TIMESTAMP_PATTERN)} THEN try_cast({text} AS timestamp_ltz) END"


def month_start(date: str, offset: int = 0) -> str:
    """Truncate `date` to the first day of its month and add `offset` months."""
    first_day = f"trunc({date}, 'MM')"
    return f"add_months({first_day}, {offset})" if offset else first_day


def utc_date(timestamp: str) -> str:
    """Return the UTC date of `timestamp`."""
    return f"CAST({_to_utc_timestamp_ntz(timestamp)} AS date)"


def format_utc_timestamp(timestamp: str) -> str:
    """Format `timestamp` as a human-readable UTC string."""
    return f"concat(string({_to_utc_timestamp_ntz(timestamp)}), ' UTC')"


def overlaps(start: str, end: str, other_start: str, other_end: str) -> str:
    """Check whether two inclusive date ranges overlap. Assumes start <= end; a null `other_end` is open-ended."""
    return (
        f"({other_start} <= {end} AND ({other_end} IS NULL OR {other_end} >= {start}))"
    )


def _to_utc_timestamp_ntz(timestamp: str) -> str:
    return f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
