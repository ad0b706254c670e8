"""UTC date and timestamp helpers. All results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_RFC3339_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"

# A calendar date and an optional, possibly partial time, each with or without separators.
_ISO8601_PATTERN = (
    r"\A(?=\d{8}|\d{4}-\d\d-)(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)

# Epoch seconds from the start of year 1 to the end of year 9999, inclusive.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def period_number(time: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length ``seconds`` between the Unix epoch and ``time``."""
    return F.floor(F.unix_seconds(time) / seconds)


def period_start(time: Column | str, seconds: int) -> Column:
    """Truncate ``time`` to the start of its UTC minute, hour or other fixed-length period."""
    return F.timestamp_seconds(period_number(time, seconds) * seconds)


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(time, DAY).cast("int"))


def add_seconds(time: Column | str, seconds: int) -> Column:
    """Add ``seconds``, which may be negative, to a timestamp."""
    return F.timestamp_micros(F.unix_micros(time) + seconds * 1_000_000)


def iso_seconds(time: Column | str) -> Column:
    """Format a timestamp in UTC like ``2024-03-25T09:05:00``, truncating fractional seconds."""
    timestamp_ntz = F.timestamp_add(
        "SECOND", F.unix_seconds(time), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return F.replace(timestamp_ntz.cast("string"), F.lit(" "), F.lit("T"))


def iso_micros(time: Column | str) -> Column:
    """Format a timestamp in UTC like ``2024-03-25T09:05:00.000250Z``."""
    fraction = F.lpad(
        F.pmod(F.unix_micros(time), F.lit(1_000_000)).cast("string"), 6, "0"
    )
    return F.concat(iso_seconds(time), F.lit("."), fraction, F.lit("Z"))


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 calendar date-time, assuming UTC if it has no offset. Invalid input yields null.

    A space may replace the ``T``, and omitted trailing components default to 0. The text is normalized
    first, because Spark's cast rejects some valid ISO 8601 forms and accepts ``2024`` or ``10:15``.
    """
    defaults = ("", "", "", "00", "00", "00", "0", "Z")
    parts = (
        F.coalesce(
            F.nullif(F.regexp_extract(text, _ISO8601_PATTERN, group), F.lit("")),
            F.lit(default),
        )
        for group, default in enumerate(defaults, 1)
    )
    normalized = F.format_string("%s-%s-%sT%s:%s:%s.%s%s", *parts)
    return (
        F.when(text.rlike(_RFC3339_PATTERN), text)
        .when(text.rlike(_ISO8601_PATTERN), normalized)
        .try_cast("timestamp")
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a timestamp, or null if outside the years 1 to 9999."""
    return F.when(seconds.between(*_EPOCH_RANGE), F.timestamp_seconds(seconds))
