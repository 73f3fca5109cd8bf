"""Arithmetic, rounding and formatting helpers for report metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part, total) * 100


def response_minutes(seconds: Column) -> Column:
    """Convert seconds to minutes."""
    return seconds.cast("double") / 60


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def round_metric(value: Column, decimals: int) -> Column:
    """Round like NumPy: scale, round half to even, then scale back. ``round`` and ``bround`` both differ on 1.015."""
    scale = 10**decimals
    return F.rint(value * scale) / scale


def format_metric(value: Column | str, decimals: int) -> Column:
    """Format a metric with fixed decimal places and no thousands separator. Exact ties round to even."""
    return F.call_function("format_number", value, F.lit("0." + "0" * decimals))
