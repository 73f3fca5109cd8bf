"""Date and timestamp helpers, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Spark's cast also accepts partial dates, zone names and year 0, so the format is validated first.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
)


def received_utc(text: Column) -> Column:
    """Parse an ISO timestamp with ``Z`` or an offset, truncated to microseconds. Returns null for other input."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def split_iso_timestamp(text: Column | str) -> tuple[Column, Column]:
    """Split an ISO timestamp into its date and ``HH:mm:ss`` parts without applying the offset."""
    return F.substring(text, 1, 10).try_cast("date"), F.substring(text, 12, 8)


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def periods_since_epoch(instant: Column | str, period_micros: int) -> Column:
    """Return the number of periods of ``period_micros`` microseconds since the Unix epoch, rounded down."""
    epoch_micros = F.unix_micros(instant)
    return F.call_function(
        "div",
        epoch_micros - F.pmod(epoch_micros, F.lit(period_micros)),
        F.lit(period_micros),
    )


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        periods_since_epoch(instant, MICROS_PER_DAY).cast("int")
    )


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.timestamp_micros(
        periods_since_epoch(instant, MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date, "week")
