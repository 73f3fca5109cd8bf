"""Metrics for the impact of late-arriving emails on the stored tables.

Both metrics first aggregate to one row per thread and load date, so window size is bounded by the number of dates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaydesk.functions.times import utc_date
from quaydesk.operators.threads import (
    RECEIVED_AT_COLUMN,
    THREAD_ORDER_COLUMNS,
    filter_threaded_emails,
)

# A daily load normally ingests the previous day's emails.
EXPECTED_DELAY_DAYS = 1


def summarize_late_arrivals(emails: DataFrame) -> DataFrame:
    """Return per-load counts of emails, late emails and existing threads with an earlier first email, plus the max delay."""
    delay_days = F.datediff("loaded_on", utc_date(RECEIVED_AT_COLUMN))
    thread_loads = emails.groupBy("thread_id", "loaded_on").agg(
        F.count("*").alias("loaded"),
        F.count_if(delay_days > EXPECTED_DELAY_DAYS).alias("late"),
        F.max(delay_days).alias("delay"),
        F.min(RECEIVED_AT_COLUMN).alias("earliest"),
    )
    prior_loads_window = (
        Window.partitionBy("thread_id")
        .orderBy("loaded_on")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        thread_loads.withColumn(
            "earliest_before", F.min("earliest").over(prior_loads_window)
        )
        .groupBy("loaded_on")
        .agg(
            F.sum("loaded").alias("loaded_emails"),
            F.sum("late").alias("late_emails"),
            F.max("delay").alias("max_delay_days"),
            F.expr(
                "count_if(thread_id IS NOT NULL AND earliest < earliest_before) AS backdated_threads"
            ),
        )
    )


def find_response_metric_drift(emails: DataFrame) -> DataFrame:
    """Return threads whose first email's sender or folder differs from the value stored when they first got a response."""
    thread_loads = (
        filter_threaded_emails(emails)
        .groupBy("thread_id", "loaded_on")
        .agg(
            F.count("*").alias("loaded"),
            F.min(F.struct(*THREAD_ORDER_COLUMNS, "from_email", "folder")).alias(
                "opener"
            ),
        )
    )
    window = Window.partitionBy("thread_id").orderBy("loaded_on")
    return (
        thread_loads.withColumns(
            {
                "loaded": F.sum("loaded").over(window),
                "opener": F.min("opener").over(window),
            }
        )
        .filter("loaded >= 2")
        .groupBy("thread_id")
        .agg(
            F.min("loaded_on").alias("written_on"),
            F.max("opener").alias("stored"),
            F.min("opener").alias("actual"),
        )
        .filter(
            "NOT (stored.from_email <=> actual.from_email AND stored.folder <=> actual.folder)"
        )
        .selectExpr(
            "thread_id",
            "written_on",
            "stored.from_email AS stored_from_email",
            "stored.folder AS stored_folder",
            "actual.from_email",
            "actual.folder",
        )
    )
