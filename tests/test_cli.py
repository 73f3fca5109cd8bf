"""End-to-end CLI tests for the daily support desk workflows."""

import json
from pathlib import Path

import pytest

from quaydesk.cli import main
from quaydesk.queries import ingest_sql, streams_sql, triage_sql
from quaydesk.sources.inputs import read_input
from quaydesk.sources.page_files import write_page_files
from tests.comparing import assert_results_equal, sorted_rows, run_sql


@pytest.fixture
def run(warehouse, awkward_dir):
    return lambda *args: main(
        ["--warehouse", warehouse.root, "--data", awkward_dir, *args]
    )


def test_ingest_and_reports(spark, run, warehouse, awkward_dir):
    run("import-messages")
    run("ingest", "2024-04-02")
    run("morning-report")
    run("daily-report")
    run("dashboard", "--start", "2024-01-01", "--folders", "Billing")
    assert_results_equal(
        warehouse.scan_emails(), run_sql(streams_sql.STREAM_INGEST, awkward_dir)
    )
    reported_total = sum(
        count for (count,) in sorted_rows(warehouse.daily_report.read(), "total_emails")
    )
    assert reported_total == warehouse.scan_emails().count()
    response_rate_df = spark.read.parquet(
        f"{warehouse.editions('dashboard').latest()}/overall_response_rate"
    )
    assert sorted_rows(response_rate_df, "total_emails") == [
        (warehouse.scan_emails("Billing").count(),)
    ]


def test_serve_requests_publishes_report(spark, run, warehouse, awkward_dir):
    run("import-messages")
    run("serve-requests")
    report_df = spark.read.parquet(warehouse.editions("request_report").latest())
    assert_results_equal(
        report_df, run_sql(ingest_sql.REQUESTED_MAIL_INGEST, awkward_dir)
    )


def test_triage_options(run, warehouse, awkward_dir):
    run("merge-sheet")
    run("triage", "--forward-to", "human@x.example", "--max-messages", "2", "--allow")
    assert (
        sorted_rows(warehouse.outbox.read(), "recipient") == [("human@x.example",)] * 6
    )
    run("train", "--test-from", "2024-03-31")
    run("triage", "--reader", "learned")
    [snapshot_path] = Path(warehouse.editions("triage_snapshot").latest()).glob(
        "*.json"
    )
    n_queued = run_sql(triage_sql.TRIAGE_UNREAD_MAIL, awkward_dir).num_rows
    assert sum(json.loads(snapshot_path.read_text())["totals"].values()) == n_queued


def test_settle_outbox_publishes_pending_sends(spark, run, warehouse, awkward_dir):
    run("triage", "--await-sends")
    run("settle-outbox")
    pending_df = spark.read.parquet(warehouse.editions("pending_sends").latest()).drop(
        "user_email"
    )
    assert_results_equal(pending_df, run_sql(triage_sql.SETTLE_OUTBOX, awkward_dir))


def test_stream_ingests_export_files_in_micro_batches(
    spark, run, warehouse, awkward_dir, tmp_path
):
    write_page_files(
        read_input(spark, awkward_dir, "message_pages").coalesce(1),
        str(tmp_path / "export"),
    )
    # Simulate a file truncated partway through its first line.
    (tmp_path / "export" / "cut.json").write_text('{"page_')
    run("import-messages")
    run(
        "stream",
        "ingest",
        str(tmp_path / "export"),
        "--format",
        "json",
        "--batch-bytes",
        "10",
    )
    assert warehouse.messages.last_batch() == 3
    assert_results_equal(
        warehouse.scan_emails(), run_sql(streams_sql.STREAM_INGEST, awkward_dir)
    )
    assert sorted_rows(warehouse.damaged_lines.read(), "damaged_line") == [('{"page_',)]


def test_triage_after_resume_leaves_outbox_unchanged(run, warehouse):
    run("resume-triage")
    outbox_rows = sorted_rows(warehouse.outbox.read())
    run("triage")
    assert outbox_rows and sorted_rows(warehouse.outbox.read()) == outbox_rows


def test_stream_triage_matches_reference_sql(run, warehouse, awkward_dir):
    run(
        "stream",
        "triage",
        f"{awkward_dir}/inbox_messages.parquet",
        "--sheet-history",
        "--settings-log",
    )
    expected = run_sql(streams_sql.STREAM_TRIAGE, awkward_dir)
    assert_results_equal(
        warehouse.decisions.read().select(*expected.column_names), expected
    )


def test_query_publishes_result(spark, run, warehouse, awkward_dir):
    run("query", "send_audit")
    published_df = spark.read.parquet(warehouse.editions("queries/send_audit").latest())
    assert_results_equal(published_df, run_sql(triage_sql.SEND_AUDIT, awkward_dir))


def test_error_message_names_missing_option(spark, run, warehouse):
    with pytest.raises(SystemExit, match="--model-url"):
        run("triage", "--reader", "hosted")
    with pytest.raises(SystemExit, match="--data"):
        main(["--warehouse", warehouse.root, "merge-sheet"])
