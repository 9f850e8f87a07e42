"""Arithmetic on UTC TIMESTAMP_NTZ values, independent of the session time zone."""

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_FIRST_MONDAY = "DATE '0001-01-01'"


def epoch_micros(timestamp: str) -> str:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    seconds = f"CAST({timestamp} - {_EPOCH} AS DECIMAL(18, 6))"
    return f"CAST({seconds} * {MICROS_PER_SECOND} AS BIGINT)"


def epoch_seconds(timestamp: str) -> str:
    """Convert to whole epoch seconds, which unlike TIMESTAMP_NTZ allow Parquet data skipping."""
    return f"bigint(floor(CAST({timestamp} - {_EPOCH} AS DECIMAL(18, 6))))"


def from_epoch_micros(micros: str) -> str:
    """Convert microseconds since the Unix epoch to a TIMESTAMP_NTZ."""
    return f"timestampadd(MICROSECOND, {micros}, {_EPOCH})"


def weekday_number(day: str) -> str:
    """Return the ordinal of a Monday-to-Friday date in a sequence that skips weekends."""
    return f"(datediff({day}, {_FIRST_MONDAY}) DIV 7 * 5 + weekday({day}))"


def from_weekday_number(ordinal: str) -> str:
    """Convert an ordinal from :func:`weekday_number` back to a date."""
    return f"date_add({_FIRST_MONDAY}, int({ordinal} DIV 5 * 7 + {ordinal} % 5))"
