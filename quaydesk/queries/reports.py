"""Dashboard report queries. Unless noted otherwise, they cover the 14 days ending on the latest stored date."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaydesk.functions.metrics import response_minutes
from quaydesk.operators import reports, sketches, threads
from quaydesk.operators.inbox import deduplicate_fetches
from quaydesk.operators.keyed import build_key_filter
from quaydesk.operators.selection import (
    Selection,
    get_default_selection,
    filter_options,
    select_emails,
)
from quaydesk.operators.triage_stats import with_rule_predictions
from quaydesk.plans import dashboard
from quaydesk.queries.common import (
    read_inbox,
    read_pages,
    read_resolved_folders,
    create_seeded_warehouse,
)
from quaydesk.sources.inputs import read_input
from quaydesk.sources.warehouse import Warehouse

# Default named selections, used when the caller does not provide any.
SAVED_SELECTIONS = {
    "february": Selection(
        date(2024, 2, 1),
        date(2024, 2, 29),
        ["Inbox", "Support", "Notices", "Driver's Queries"],
    ),
    "since_march": Selection(start=date(2024, 3, 1)),
    "billing": Selection(folders=["Billing"]),
    "nothing": Selection(folders=[]),
}
CHART_SELECTION = Selection(
    date(2024, 1, 15), date(2024, 3, 15), ["Inbox", "Support", "Billing", "Notices"]
)

# Default cutoff load date (inclusive) for the initial build of the daily report.
FIRST_REPORT_BUILD = date(2024, 3, 29)


def folder_summary(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Publish the email count, response rate and average response time for each folder.

    Minutes are rounded to one decimal place and the rate to two. A folder with no responses has 0 for both and a
    null responded count.
    """
    emails = read_input(spark, data_dir, "email_group")
    editions = Warehouse.scratch(spark, data_dir).editions("folder_summary")
    return dashboard.publish_folder_summary(editions, emails, selection)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Publish all dashboard reports and return the metrics overall, by folder, by date, and by folder and date.

    ``grain`` identifies each row's aggregation level. The reports are published together as a single edition.
    """
    emails = read_input(spark, data_dir, "email_group")
    editions = Warehouse.scratch(spark, data_dir).editions("dashboard")
    return reports.aggregate_metrics_by_grain(
        dashboard.refresh_dashboard(editions, emails, selection)
    )


def publish_dashboard_charts(
    spark: SparkSession, data_dir: str, selection: Selection = CHART_SELECTION
) -> DataFrame:
    """Publish the dashboard for the selected dates and folders, and return the data points of its six charts.

    Each row has a ``chart``, a folder and/or date, a display ``label`` and a ``value``.
    """
    emails = read_input(spark, data_dir, "email_group")
    editions = Warehouse.scratch(spark, data_dir).editions("dashboard")
    return reports.build_chart_points(
        dashboard.refresh_dashboard(editions, emails, selection)
    )


def dashboard_custom_selection(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, Selection] = SAVED_SELECTIONS,
) -> DataFrame:
    """Return per-folder metrics for each named selection of dates and folders.

    An unset start date, end date or folder list falls back to its default independently of the other fields.
    """
    emails = read_input(spark, data_dir, "email_group")
    defaults = get_default_selection(emails)
    resolved_selections = {
        name: selection.with_defaults(defaults)
        for name, selection in selections.items()
    }
    return reports.aggregate_metrics_by_selection(emails, resolved_selections)


def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the folders and date bounds available in the dashboard filters."""
    return filter_options(read_input(spark, data_dir, "email_group"))


def selected_emails(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return the messages included in the reports, with or without a response."""
    return select_emails(read_input(spark, data_dir, "email_group"), selection)


def volume_by_date_folder(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Count messages by date and folder."""
    return reports.volume_by_date_folder(selected_emails(spark, data_dir, selection))


def volume_by_date(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Count messages by date."""
    return reports.volume_by_date(selected_emails(spark, data_dir, selection))


def overall_response_rate(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return the overall response rate, as a number and as formatted text for the dashboard."""
    return reports.overall_response_rate(_counts(spark, data_dir, selection))


def avg_response_time(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return the overall average response time in minutes, as a number and as formatted text for the dashboard."""
    return reports.avg_response_time(_load_selection_facts(spark, data_dir, selection))


def response_rate_by_folder(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return the response rate by folder. The rate is null for folders with no responses."""
    return reports.response_rate_by_folder(_counts(spark, data_dir, selection))


def response_rate_by_folder_date(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return the message counts and response rate by folder and date."""
    return reports.response_rate_by_folder_date(_counts(spark, data_dir, selection))


def avg_response_time_by_folder_date(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return the average response time by folder and date, omitting groups with no responses."""
    return reports.avg_response_time_by_folder_date(
        _load_selection_facts(spark, data_dir, selection)
    )


def responded_by_date_folder(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Count messages with a response by date and folder."""
    return reports.responded_by_date_folder(_counts(spark, data_dir, selection))


def join_responses(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return the dashboard's detail rows: each message with a response, joined to its thread's response metric.

    The ``_resp`` columns describe the thread's first message, which may predate the selected date range.
    """
    emails = read_input(spark, data_dir, "email_group")
    selected = select_emails(emails, selection)
    responses = threads.thread_response_times(
        emails.transform(build_key_filter(selected, ["thread_id"]))
    )
    messages = selected.selectExpr(
        "email_id", "thread_id", "from_email", "folder", "received_date AS date"
    )
    responded = threads.join_responses(messages, responses)
    return responded.withColumn(
        "response_minutes", response_minutes(F.col("response_time_seconds"))
    )


def response_time_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response rate and average response time by support domain, across all dates.

    Only emails that were both fetched and stored are included: the rules need the body and the metric needs the thread.
    """
    emails = read_input(spark, data_dir, "email_group")
    domains = deduplicate_fetches(
        with_rule_predictions(read_inbox(spark, data_dir))
    ).select("email_id", "domain")
    facts = reports.aggregate_response_facts(
        emails.join(domains, "email_id"), threads.response_seconds(emails), ["domain"]
    )
    return reports.with_response_metrics(facts)


def rolling_folder_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 14-day folder metrics for every date in the history, for trend analysis.

    All currently known responses count, including those received after a row's ``end_date``.
    """
    emails = read_input(spark, data_dir, "email_group")
    facts = reports.aggregate_daily_facts(emails, threads.response_seconds(emails))
    return reports.rolling_folder_summary(facts, get_default_selection(emails).end)


def approx_distinct_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sender and thread counts at each grain, across all dates.

    Message counts are exact. The estimates have a standard error of under 1%.
    """
    return sketches.approx_distinct_senders(read_input(spark, data_dir, "email_group"))


def ingest_to_folder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exported pages and publish the morning folder report in a single job.

    The report is published only if the load and the metric refresh succeed.
    """
    warehouse = create_seeded_warehouse(spark, data_dir)
    return dashboard.run_morning_report(
        warehouse, read_pages(spark, data_dir), read_resolved_folders(spark, data_dir)
    )


def incremental_daily_report(
    spark: SparkSession, data_dir: str, first_build: date = FIRST_REPORT_BUILD
) -> DataFrame:
    """Build the daily report for all dates as of ``first_build``, then apply each later load incrementally.

    The ``added_`` columns are deltas from the initial build. Counts for past dates can also increase when a new
    message responds to an older email.
    """
    emails = read_input(spark, data_dir, "email_group")
    report = Warehouse.scratch(spark, data_dir).daily_report
    load_no = F.datediff("loaded_on", F.lit(first_build))
    dashboard.update_daily_report_incrementally(report, emails, load_no, through=0)
    initial_report = report.read()
    for (next_load_no,) in sorted(
        emails.filter(load_no > 0).select(load_no).distinct().collect()
    ):
        dashboard.update_daily_report_incrementally(
            report, emails, load_no, through=next_load_no
        )
    return reports.compute_report_growth(initial_report, report.read())


def _load_selection_facts(
    spark: SparkSession, data_dir: str, selection: Selection
) -> DataFrame:
    return reports.compute_selection_facts(
        read_input(spark, data_dir, "email_group"), selection
    )


def _counts(spark: SparkSession, data_dir: str, selection: Selection) -> DataFrame:
    return reports.compute_selection_counts(
        read_input(spark, data_dir, "email_group"), selection
    )
