"""Report publishing jobs. Each version is published atomically, so readers never see partial output."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaydesk.operators import reports
from quaydesk.operators.keyed import build_key_filter
from quaydesk.operators.selection import (
    Selection,
    get_date_bounds,
    get_default_selection,
    filter_options,
)
from quaydesk.operators.threads import response_seconds
from quaydesk.plans.ingest import catch_up
from quaydesk.session import checkpointed, run_concurrently
from quaydesk.sources.csv_files import write_csv
from quaydesk.sources.files import VersionedStore
from quaydesk.sources.tables import BATCH, UpsertTable
from quaydesk.sources.warehouse import Warehouse


def refresh_dashboard(
    report_store: VersionedStore,
    emails: DataFrame,
    selection: Selection = Selection(),
    stored: reports.ResponseReader | None = None,
) -> DataFrame:
    """Publish all dashboard reports for a selection, with display labels on the charts, and return the facts.

    Messages are aggregated once and checkpointed. Deriving the reports from that checkpoint keeps them consistent.
    """
    date_bounds = get_date_bounds(emails).first()
    selection = selection.with_defaults(get_default_selection(emails, date_bounds))
    facts = checkpointed(reports.compute_selection_facts(emails, selection, stored))
    overview_tables = {
        "overall_response_rate": reports.overall_response_rate(facts),
        "avg_response_time": reports.avg_response_time(facts),
        "filter_options": filter_options(emails, date_bounds),
    }
    with report_store.publishing() as output_dir:
        run_concurrently(
            emails.sparkSession,
            *(
                partial(_write_chart, table, f"{output_dir}/{name}")
                for name, table in reports.build_chart_tables(facts).items()
            ),
            *(
                partial(_write_report, table, f"{output_dir}/{name}")
                for name, table in overview_tables.items()
            ),
            partial(
                _write_summary,
                reports.folder_summary(facts),
                f"{output_dir}/folder_summary",
            ),
        )
    return facts


def publish_folder_summary(
    report_store: VersionedStore,
    emails: DataFrame,
    selection: Selection = Selection(),
    stored: reports.ResponseReader | None = None,
) -> DataFrame:
    """Publish the folder summary as a sorted CSV with display headers, and return the summary."""
    summary = checkpointed(
        reports.folder_summary(
            reports.compute_selection_facts(emails, selection, stored)
        )
    )
    with report_store.publishing() as output_dir:
        _write_summary(summary, output_dir)
    return summary


def run_morning_report(
    warehouse: Warehouse, pages: DataFrame, resolved_folders: DataFrame
) -> DataFrame:
    """Load all pending pages and refresh the metrics, then publish a per-folder report for the last 14 days."""
    catch_up(warehouse, pages, resolved_folders)
    facts = reports.compute_selection_facts(
        warehouse.messages.read(), stored=warehouse.responses.read
    )
    report = reports.aggregate_metrics_by(facts, "folder").drop("response_rate_pct")
    with warehouse.editions("morning_report").publishing() as output_dir:
        report.write.parquet(output_dir)
    return warehouse.spark.read.schema(report.schema).parquet(output_dir)


def update_daily_report_incrementally(
    report: UpsertTable, emails: DataFrame, batch_id: Column, through: int
) -> None:
    """Update the stored facts per day and folder up to batch ``through``. ``batch_id`` is each message's batch.

    Only threads with new messages are recomputed. Their previous contribution is subtracted and their current
    one is added, which also corrects earlier days affected by late-arriving messages. The table records the
    last applied batch as a high-water mark, so reapplying a batch is a no-op.
    """
    loaded_emails = emails.filter(batch_id <= through)
    last_applied_batch = report.mark("load", None)
    if last_applied_batch is None:
        report.upsert(
            reports.aggregate_daily_facts(
                loaded_emails, response_seconds(loaded_emails)
            ),
            load=through,
        )
    elif last_applied_batch < through:
        loaded_emails = loaded_emails.withColumn(
            "is_new", batch_id > last_applied_batch
        )
        affected_emails = loaded_emails.transform(
            build_key_filter(loaded_emails.filter("is_new"), ["thread_id"])
        ).filter("thread_id IS NOT NULL")
        deltas = reports.compute_fact_deltas(
            affected_emails.unionByName(
                loaded_emails.filter("is_new AND thread_id IS NULL")
            )
        )
        facts = (
            deltas.withColumn("changed", F.lit(True))
            .unionByName(report.read(), allowMissingColumns=True)
            .groupBy(*report.key)
            .agg(*reports.fact_aggregates(), F.bool_or("changed").alias("changed"))
        )
        report.upsert(facts.filter("changed"), load=through)


def update_stored_daily_report(warehouse: Warehouse) -> None:
    """Apply all pending batches to the daily report, regardless of which job wrote them or how many ran per day."""
    messages = warehouse.messages
    last_batch = messages.last_batch()
    update_daily_report_incrementally(
        warehouse.daily_report, messages.read_batches(), F.col(BATCH), last_batch
    )


def _write_chart(chart: DataFrame, path: str) -> None:
    reports.sort_report(chart).withColumnsRenamed(reports.FIGURE_LABELS).write.parquet(
        path
    )


def _write_report(report: DataFrame, path: str) -> None:
    reports.sort_report(report).write.parquet(path)


def _write_summary(summary: DataFrame, path: str) -> None:
    write_csv(reports.apply_summary_headers(reports.sort_report(summary)), path)
