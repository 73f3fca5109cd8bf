"""Volume, response rate and response time reports by folder and date.

Rates and means are per *message*: every message in a thread with a response counts as responded, including
the first, and is grouped by its own folder and date. Response times are computed from the full history.

All response reports roll up one small *fact table* holding the message count, responded count and total
response seconds per folder and date. They differ in how they represent "no response".
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaydesk.functions.metrics import (
    format_metric,
    percent,
    response_minutes,
    round_metric,
    zero_if_null,
)
from quaydesk.operators.keyed import KeyFilter, build_key_filter
from quaydesk.operators.selection import DEFAULT_DAYS, Selection, select_emails
from quaydesk.operators.threads import (
    get_responded_thread_ids,
    response_seconds,
    response_seconds_before_and_after,
)

# Reads stored response times with a key filter on thread ID, e.g. ``Warehouse.responses.read``.
ResponseReader = Callable[[KeyFilter], DataFrame]

FACT_SUMS = ("total_emails", "responded_emails", "response_seconds")
_EXACT_SECONDS = "decimal(18, 6)"

# Display labels for the metric columns.
FIGURE_LABELS = {
    "email_count": "Email Count",
    "total_emails": "Total Emails",
    "responded_emails": "Responded Emails",
    "avg_response_min": "Avg. Response Time (min)",
    "response_rate_pct": "Response Rate (%)",
}


def volume_by_date_folder(emails: DataFrame) -> DataFrame:
    """Count messages per date and folder."""
    return emails.groupBy(F.col("received_date").alias("date"), "folder").agg(
        F.count("*").alias("email_count")
    )


def volume_by_date(emails: DataFrame) -> DataFrame:
    """Count messages per date."""
    return emails.groupBy(F.col("received_date").alias("date")).agg(
        F.count("*").alias("email_count")
    )


def aggregate_response_facts(
    messages: DataFrame, responses: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate the message count, responded count and total response seconds by ``keys``.

    Messages are pre-aggregated per thread, so a very large thread contributes only a few rows to the join.
    Seconds are summed as decimals, so the result does not depend on how the data is partitioned.
    """
    response_times = responses.selectExpr(
        "thread_id", f"cast(response_time_seconds AS {_EXACT_SECONDS}) AS seconds"
    )
    return (
        messages.groupBy("thread_id", *keys)
        .count()
        .join(response_times, "thread_id", "left")
        .groupBy(*keys)
        .agg(
            F.expr("sum(count) AS total_emails"),
            F.expr("sum(if(seconds IS NULL, 0, count)) AS responded_emails"),
            F.expr("coalesce(sum(seconds * count), 0) AS response_seconds"),
        )
    )


def aggregate_daily_facts(emails: DataFrame, responses: DataFrame) -> DataFrame:
    """Aggregate response facts by folder and date."""
    return aggregate_response_facts(
        emails.withColumnRenamed("received_date", "date"), responses, ["folder", "date"]
    )


def compute_selection_facts(
    emails: DataFrame,
    selection: Selection = Selection(),
    stored: ResponseReader | None = None,
) -> DataFrame:
    """Compute a selection's daily facts from ``stored`` response times if given, otherwise from the history in ``emails``.

    Threads without a selected message are filtered out during the scan, so they are neither sorted nor shuffled.
    """
    selected = select_emails(emails, selection)
    thread_filter = build_key_filter(selected, ["thread_id"])
    return aggregate_daily_facts(
        selected,
        stored(thread_filter) if stored else response_seconds(thread_filter(emails)),
    )


def compute_selection_counts(
    emails: DataFrame, selection: Selection = Selection()
) -> DataFrame:
    """Compute a selection's daily facts with null ``response_seconds``, which is cheaper and sufficient for rates."""

    def flag_responses(thread_filter: KeyFilter) -> DataFrame:
        return get_responded_thread_ids(thread_filter(emails)).withColumn(
            "response_time_seconds", F.lit(0)
        )

    return compute_selection_facts(emails, selection, flag_responses).withColumn(
        "response_seconds", F.lit(None).cast("double")
    )


def compute_fact_deltas(emails: DataFrame) -> DataFrame:
    """Compute the daily fact deltas for messages flagged ``is_new``. ``emails`` must contain their complete threads.

    A new message can add or change its thread's response, which also affects the facts for the older messages' dates.
    """
    response_times = response_seconds_before_and_after(emails).selectExpr(
        "thread_id",
        f"cast(before AS {_EXACT_SECONDS})",
        f"cast(after AS {_EXACT_SECONDS})",
    )
    return (
        emails.groupBy("thread_id", "folder", F.col("received_date").alias("date"))
        .agg(F.count("*").alias("now"), F.expr("count_if(NOT is_new) AS old"))
        .join(response_times, "thread_id", "left")
        .groupBy("folder", "date")
        .agg(
            F.expr("sum(now - old) AS total_emails"),
            F.expr(
                "sum(if(after IS NULL, 0, now) - if(before IS NULL, 0, old)) AS responded_emails"
            ),
            F.expr(
                "coalesce(sum(after * now), 0) - coalesce(sum(before * old), 0) AS response_seconds"
            ),
        )
        .filter(" OR ".join(f"{name} != 0" for name in FACT_SUMS))
    )


def fact_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll facts up to a coarser grain."""
    return [F.sum(name).alias(name) for name in FACT_SUMS]


def with_response_metrics(facts: DataFrame) -> DataFrame:
    """Replace ``response_seconds`` with the response rate and mean response minutes. The mean is null without a response."""
    return facts.withColumns(
        {
            "response_rate_pct": percent("responded_emails", "total_emails"),
            "avg_response_min": F.try_divide(
                response_minutes(F.col("response_seconds")), "responded_emails"
            ),
        }
    ).drop("response_seconds")


def aggregate_metrics_by(facts: DataFrame, *keys: str) -> DataFrame:
    """Aggregate counts, response rate and mean response minutes by ``keys``, omitting groups with no messages."""
    return with_response_metrics(
        facts.groupBy(*keys).agg(*fact_aggregates()).filter("total_emails > 0")
    )


def grain_name() -> Column:
    """Return a column that labels each row's grain within ``cube("folder", "date")``."""
    return F.expr(
        "array('folder_date', 'folder', 'date', 'overall')[grouping_id()] AS grain"
    )


def aggregate_metrics_by_grain(facts: DataFrame) -> DataFrame:
    """Aggregate metrics overall, per folder, per date, and per folder and date."""
    cube = facts.cube("folder", "date").agg(grain_name(), *fact_aggregates())
    return with_response_metrics(cube.select("grain", "folder", "date", *FACT_SUMS))


def aggregate_metrics_by_selection(
    emails: DataFrame, selections: Mapping[str, Selection]
) -> DataFrame:
    """Aggregate per-folder metrics for named selections in one pass over their threads. Each must have both dates set."""
    in_any_selection = reduce(
        or_,
        (selection.covers("received_date") for selection in selections.values()),
        F.lit(False),
    )
    names = F.array(
        *(
            F.when(selection.covers("date"), name)
            for name, selection in selections.items()
        )
    )
    selected = emails.filter(in_any_selection)
    facts = aggregate_daily_facts(
        selected,
        response_seconds(emails.transform(build_key_filter(selected, ["thread_id"]))),
    )
    return aggregate_metrics_by(
        facts.withColumn("selection", F.explode(F.array_compact(names))),
        "selection",
        "folder",
    )


def overall_response_rate(facts: DataFrame) -> DataFrame:
    """Return the overall response rate, or no rows if the selection is empty."""
    return (
        aggregate_metrics_by(facts)
        .drop("avg_response_min")
        .withColumn("rate_text", format_metric("response_rate_pct", 2))
    )


def avg_response_time(facts: DataFrame) -> DataFrame:
    """Return the overall mean response time, or no rows if there are no responses."""
    return (
        aggregate_metrics_by(facts)
        .filter("responded_emails > 0")
        .select(
            "responded_emails",
            "avg_response_min",
            format_metric("avg_response_min", 1).alias("minutes_text"),
        )
    )


def response_rate_by_folder(facts: DataFrame) -> DataFrame:
    """Return the response rate per folder. The rate is null for folders with no responses."""
    return aggregate_metrics_by(facts, "folder").selectExpr(
        "folder", "nullif(response_rate_pct, 0) AS response_rate_pct"
    )


def response_rate_by_folder_date(facts: DataFrame) -> DataFrame:
    """Return counts and response rate per folder and date. The rate is 0 for groups with no responses."""
    return with_response_metrics(facts).drop("avg_response_min")


def avg_response_time_by_folder_date(facts: DataFrame) -> DataFrame:
    """Return mean response minutes per folder and date, omitting groups with no responses."""
    return with_response_metrics(facts.filter("responded_emails > 0")).select(
        "folder", "date", "avg_response_min"
    )


def responded_by_date_folder(facts: DataFrame) -> DataFrame:
    """Return the responded message count per date and folder, omitting groups with no responses."""
    return facts.filter("responded_emails > 0").select(
        "date", "folder", "responded_emails"
    )


def folder_summary(facts: DataFrame) -> DataFrame:
    """Return rounded metrics per folder. With no responses, the responded count is null and the mean and rate are 0."""
    return aggregate_metrics_by(facts, "folder").select(
        "folder",
        "total_emails",
        F.expr("nullif(responded_emails, 0) AS responded_emails"),
        round_metric(zero_if_null("avg_response_min"), 1).alias("avg_response_min"),
        round_metric(F.col("response_rate_pct"), 2).alias("response_rate_pct"),
    )


def build_chart_tables(facts: DataFrame) -> dict[str, DataFrame]:
    """Build one table per dashboard chart. The last column of each table is the plotted metric."""
    return {
        "volume_by_date": aggregate_metrics_by(facts, "date").selectExpr(
            "date", "total_emails AS email_count"
        ),
        "volume_by_date_folder": facts.selectExpr(
            "date", "folder", "total_emails AS email_count"
        ),
        "response_rate_by_folder": response_rate_by_folder(facts),
        "response_rate_by_folder_date": response_rate_by_folder_date(facts),
        "avg_response_time_by_folder_date": avg_response_time_by_folder_date(facts),
        "responded_by_date_folder": responded_by_date_folder(facts),
    }


def build_chart_points(facts: DataFrame) -> DataFrame:
    """Union the data points of all charts into one table, with the ``chart`` name, metric ``label`` and ``value``."""

    def to_chart_points(chart_name: str, table: DataFrame) -> DataFrame:
        metric_col = table.columns[-1]
        return table.withColumns(
            {
                "chart": F.lit(chart_name),
                "label": F.lit(FIGURE_LABELS[metric_col]),
                "value": F.col(metric_col).cast("double"),
            }
        )

    tables = (
        to_chart_points(chart_name, table)
        for chart_name, table in build_chart_tables(facts).items()
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )
    return combined.select("chart", "folder", "date", "label", "value")


def apply_summary_headers(summary: DataFrame) -> DataFrame:
    """Rename the folder summary's columns to display labels. Apply this last, as names with dots need escaping."""
    return summary.withColumnsRenamed({"folder": "Folder", **FIGURE_LABELS})


def sort_report(report: DataFrame) -> DataFrame:
    """Sort a report by its date and folder columns, if present, in schema order."""
    keys = [name for name in report.columns if name in ("date", "folder")]
    return report.orderBy(*keys) if keys else report


def rolling_folder_summary(facts: DataFrame, last_date: date | None) -> DataFrame:
    """Compute per-folder metrics over a rolling 14-day window ending on each calendar date up to ``last_date``."""
    periods = facts.selectExpr(
        "*", f"explode(sequence(0, {DEFAULT_DAYS - 1})) AS days_later"
    )
    periods = periods.withColumn("end_date", F.date_add("date", "days_later")).filter(
        F.col("end_date") <= last_date
    )
    return aggregate_metrics_by(periods, "end_date", "folder")


def compute_report_growth(previous_facts: DataFrame, facts: DataFrame) -> DataFrame:
    """Return counts and mean response minutes per date and folder, with both counts' growth since ``previous_facts``."""
    baseline = previous_facts.selectExpr(
        "date", "folder", "struct(total_emails, responded_emails) AS before"
    )
    return with_response_metrics(
        facts.join(baseline, ["date", "folder"], "left")
    ).selectExpr(
        "date",
        "folder",
        "total_emails",
        "responded_emails",
        "avg_response_min",
        "total_emails - coalesce(before.total_emails, 0) AS added_emails",
        "responded_emails - coalesce(before.responded_emails, 0) AS added_responded",
    )
