"""Thread-level statistics. Every thread has equal weight, regardless of its message count."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaydesk.functions.metrics import percent, response_minutes
from quaydesk.functions.text import normalize_address
from quaydesk.functions.times import utc_date
from quaydesk.operators.ordering import number_rows
from quaydesk.operators.threads import (
    RECEIVED_AT_COLUMN,
    first_two_in_thread,
    get_first_messages_with_response,
    get_first_messages,
    filter_threaded_emails,
)

PERCENTILES = (50, 90, 99)


def folder_handoffs(emails: DataFrame) -> DataFrame:
    """Aggregate threads by the folder of their first message and the folder of their response."""
    folder_pairs = (
        get_first_messages_with_response(emails)
        .groupBy(F.col("folder").alias("first_folder"), "second_folder")
        .agg(F.count("*").alias("thread_count"), _avg_response_minutes())
    )
    first_folder_total = F.sum("thread_count").over(Window.partitionBy("first_folder"))
    return folder_pairs.withColumn(
        "share_pct", percent("thread_count", first_folder_total)
    )


def response_time_percentiles(emails: DataFrame) -> DataFrame:
    """Compute exact nearest-rank response time percentiles by the folder of each thread's first message.

    Values are sorted and numbered globally, so ranking a skewed folder is spread across many tasks. Each percentile
    is then looked up by its offset from the folder's first position.
    """
    response_times = get_first_messages_with_response(emails).selectExpr(
        "folder", "response_time_seconds AS seconds", "xxhash64(thread_id) AS tie"
    )
    ranked = number_rows(response_times, ["folder", "seconds", "tie"], "position")
    summary_columns = ["folder", "thread_count", "mean_seconds", "max_seconds"]
    positions_sql = ", ".join(
        f"{p}, first_position + ({p} * thread_count - 1) div 100" for p in PERCENTILES
    )
    percentile_exprs = {
        f"p{p}_seconds": f"max(seconds) FILTER (WHERE p = {p})" for p in PERCENTILES
    }
    return (
        ranked.groupBy("folder")
        .agg(
            F.count("*").alias("thread_count"),
            F.avg("seconds").alias("mean_seconds"),
            F.max("seconds").alias("max_seconds"),
            F.min("position").alias("first_position"),
        )
        .selectExpr(*summary_columns, f"explode(map({positions_sql})) AS (p, position)")
        .join(ranked.select("position", "seconds"), "position")
        .groupBy(*summary_columns)
        .agg(*(F.expr(expr).alias(name) for name, expr in percentile_exprs.items()))
        .select(
            "folder", "thread_count", "mean_seconds", *percentile_exprs, "max_seconds"
        )
    )


def sender_response_summary(emails: DataFrame) -> DataFrame:
    """Summarize threads by first sender: threads opened and responded to, message count and mean response time."""
    thread_sizes = filter_threaded_emails(emails).groupBy("thread_id").count()
    return (
        get_first_messages(emails)
        .filter("from_email IS NOT NULL")
        .join(thread_sizes, "thread_id")
        .groupBy(normalize_address("from_email").alias("sender"))
        .agg(
            F.count("*").alias("threads_opened"),
            F.count("response_time_seconds").alias("threads_responded"),
            F.sum("count").alias("email_count"),
            _avg_response_minutes(),
        )
    )


def response_backlog(emails: DataFrame) -> DataFrame:
    """Count threads opened, responded to and still waiting at end of day, by first message's folder and UTC date.

    A folder has no row for dates on which no thread was opened or responded to. The running sum reads one row per
    folder and date, so the size of each window partition is bounded by the number of dates.
    """
    first_folder = F.first("folder").over(
        Window.partitionBy("thread_id").orderBy("thread_pos")
    )
    daily_counts = (
        first_two_in_thread(emails)
        .withColumn("folder", first_folder)
        .groupBy("folder", utc_date(RECEIVED_AT_COLUMN).alias("date"))
        .agg(
            F.expr("count_if(thread_pos = 1) AS opened"),
            F.expr("count_if(thread_pos = 2) AS responded"),
        )
    )
    return daily_counts.selectExpr(
        "folder",
        "date",
        "opened AS threads_opened",
        "responded AS threads_responded",
        "sum(opened - responded) OVER (PARTITION BY folder ORDER BY date) AS threads_waiting",
    )


def _avg_response_minutes() -> Column:
    return response_minutes(F.avg("response_time_seconds")).alias("avg_response_min")
