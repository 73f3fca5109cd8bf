"""Date and folder filters that select the messages for a report."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quaydesk.operators.ordering import number_rows

# Length of the default reporting period, which ends on the latest stored date.
DEFAULT_DAYS = 14

# The partition column of the stored message table.
MONTH_COLUMN = "received_month"


@dataclass(frozen=True)
class Selection:
    """An inclusive date range and exact folder names. ``None`` uses the default; an empty list selects nothing."""

    start: date | None = None
    end: date | None = None
    folders: Sequence[str] | None = None

    def with_defaults(self, default: "Selection") -> "Selection":
        """Return a copy with each missing date filled independently from ``default``."""
        return replace(
            self, start=self.start or default.start, end=self.end or default.end
        )

    def covers(self, date_col: str) -> Column:
        """Return a predicate matching ``folder`` and ``date_col`` against this selection. Both dates must be set."""
        in_range = F.col(date_col).between(self.start, self.end)
        return (
            in_range
            if self.folders is None
            else in_range & F.col("folder").isin(list(self.folders))
        )


def get_date_bounds(emails: DataFrame) -> DataFrame:
    """Return the earliest and latest stored dates and the start of the default period."""
    max_date = F.max("received_date")
    return emails.agg(
        F.min("received_date").alias("min_date"),
        max_date.alias("max_date"),
        F.date_sub(max_date, DEFAULT_DAYS - 1).alias("default_start"),
    )


def get_default_selection(emails: DataFrame, bounds: Row | None = None) -> Selection:
    """Return a selection covering the last 14 days of the whole table.

    The date ``bounds`` are collected if not supplied, so that scans can prune on literal dates.
    """
    bounds = bounds or get_date_bounds(emails).first()
    return Selection(bounds.default_start, bounds.max_date)


def get_distinct_folders(emails: DataFrame) -> DataFrame:
    """Return the distinct folders that contain emails."""
    return emails.select("folder").distinct()


def filter_options(emails: DataFrame, bounds: Row | None = None) -> DataFrame:
    """Return one row per folder with the whole table's date bounds and default start date."""
    dates = (bounds or get_date_bounds(emails).first()).asDict()
    return get_distinct_folders(emails).withColumns(
        {name: F.lit(value).cast("date") for name, value in dates.items()}
    )


def filter_folder(emails: DataFrame, folder: str | None) -> DataFrame:
    """Filter to one folder by exact name. A null or empty name returns all rows."""
    return filter_folders(emails, [folder]) if folder else emails


def filter_folders(emails: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Filter to the listed folders. An empty list returns no rows."""
    return emails.filter(F.col("folder").isin(list(folders)))


def filter_date_range(
    emails: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Filter to messages received from ``start`` to ``end`` inclusive, pruning month partitions if present."""
    if start is None or end is None:
        return emails.filter("false")
    if MONTH_COLUMN in emails.columns:
        emails = emails.filter(F.col(MONTH_COLUMN).between(start.replace(day=1), end))
    return emails.filter(F.col("received_date").between(start, end))


def select_emails(emails: DataFrame, selection: Selection = Selection()) -> DataFrame:
    """Apply a selection. Default dates are computed from the whole table, before the folder filter."""
    if selection.start is None or selection.end is None:
        selection = selection.with_defaults(get_default_selection(emails))
    selected = filter_date_range(emails, selection.start, selection.end)
    return (
        selected
        if selection.folders is None
        else filter_folders(selected, selection.folders)
    )


def newest_first(emails: DataFrame) -> DataFrame:
    """Add a ``list_pos`` row number, ordered from the newest message to the oldest."""
    return number_rows(
        emails, [F.desc("full_received_datetime"), "email_id"], "list_pos"
    )
