"""Tests for response times and reports, using an email history small enough to verify by hand."""

import csv
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quaydesk import schemas
from quaydesk.operators import reports, threads
from quaydesk.operators.selection import Selection, select_emails
from quaydesk.plans import dashboard
from quaydesk.plans.metrics import refresh_response_metrics
from quaydesk.queries import reports as report_queries
from quaydesk.sources.inputs import read_input
from tests.building import create_df, make_stored_email, write_tables
from tests.comparing import assert_results_equal, get_physical_plan, sorted_rows

HISTORY = [
    make_stored_email("e1", "t1", "2024-03-01 23:50", "a@x.example"),
    make_stored_email("e2", "t1", "2024-03-02 00:20", "b@x.example", "Support"),
    make_stored_email("e3", "t1", "2024-03-02 09:00", "a@x.example"),
    make_stored_email("e4", "t2", "2024-03-02 10:00", None),
    make_stored_email("e5", "t2", "2024-03-02 10:00", "c@x.example"),
    make_stored_email("e6", "t3", "2024-03-02 11:00"),
    make_stored_email("e7", None, "2024-03-02 12:00", folder="Notices"),
    make_stored_email("e8", None, "2024-03-02 13:00", folder="Notices"),
]


@pytest.fixture
def emails(spark):
    return create_df(spark, schemas.MESSAGES, HISTORY)


def test_response_time_uses_second_message_and_ignores_null_thread_ids(emails):
    responses_df = threads.thread_response_times(emails)
    assert sorted_rows(responses_df) == [
        ("t1", "a@x.example", "Inbox", 1800),
        ("t2", None, "Inbox", 0),
    ]


def test_overall_metrics_are_weighted_by_message(emails):
    assert sorted_rows(
        reports.overall_response_rate(reports.compute_selection_facts(emails))
    ) == [(8, 5, 62.5, "62.50")]
    assert sorted_rows(
        reports.avg_response_time(reports.compute_selection_facts(emails))
    ) == [(5, 18.0, "18.0")]


def test_reports_handle_folder_with_no_responses(emails):
    facts_df = reports.compute_selection_facts(emails, Selection(folders=["Notices"]))
    assert sorted_rows(reports.response_rate_by_folder(facts_df)) == [("Notices", None)]
    assert sorted_rows(reports.response_rate_by_folder_date(facts_df)) == [
        ("Notices", date(2024, 3, 2), 2, 0, 0.0)
    ]
    assert sorted_rows(reports.folder_summary(facts_df)) == [
        ("Notices", 2, None, 0.0, 0.0)
    ]
    assert sorted_rows(reports.avg_response_time_by_folder_date(facts_df)) == []
    assert sorted_rows(reports.responded_by_date_folder(facts_df)) == []
    assert sorted_rows(reports.avg_response_time(facts_df)) == []


def test_response_times_use_messages_outside_selection(emails):
    facts_df = reports.compute_selection_facts(
        emails, Selection(start=date(2024, 3, 2))
    )
    assert sorted_rows(reports.avg_response_time(facts_df)) == [(4, 15.0, "15.0")]


def test_reports_prune_unused_columns(spark, awkward_dir):
    def get_scanned_columns(df):
        return set(
            re.findall(
                r"(\w+):",
                " ".join(re.findall("ReadSchema: (.*)", get_physical_plan(df))),
            )
        )

    emails_df = read_input(spark, awkward_dir, "email_group")
    base_columns = {"thread_id", "folder", "received_date"}
    assert (
        get_scanned_columns(reports.compute_selection_counts(emails_df)) == base_columns
    )
    assert get_scanned_columns(
        reports.compute_selection_facts(emails_df)
    ) == base_columns | {"full_received_datetime"}


def test_default_date_range_ends_on_latest_date_across_all_folders(spark):
    history = [
        make_stored_email("too old", None, "2024-02-29"),
        make_stored_email("oldest", None, "2024-03-01"),
        make_stored_email("latest", None, "2024-03-14", folder="Support"),
    ]
    emails_df = create_df(spark, schemas.MESSAGES, history)
    assert sorted_rows(
        select_emails(emails_df, Selection(folders=["Inbox"])), "email_id"
    ) == [("oldest",)]
    assert sorted_rows(select_emails(emails_df, Selection(folders=[]))) == []


def test_refresh_updates_only_response_time_for_existing_threads(
    spark, warehouse, emails
):
    refresh_response_metrics(warehouse.responses, emails)
    late_emails = [
        make_stored_email("e0", "t2", "2024-03-02 09:55", "z@x.example", "Support"),
        make_stored_email("e9", "t3", "2024-03-02 10:59", "n@x.example", "Claims"),
    ]
    refresh_response_metrics(
        warehouse.responses,
        create_df(spark, schemas.MESSAGES, [*late_emails, HISTORY[0]]),
    )
    assert sorted_rows(warehouse.responses.read_changes(after=1)) == [
        ("t1", "a@x.example", "Inbox", 1800.0, "unchanged"),
        ("t2", None, "Inbox", 300.0, "updated"),
        ("t3", "n@x.example", "Claims", 60.0, "inserted"),
    ]


def test_dashboard_publishes_reports_atomically(spark, warehouse, emails, stop_at):
    versions = warehouse.editions("dashboard")
    with stop_at(dashboard, "write_csv"):
        dashboard.refresh_dashboard(versions, emails)
    assert versions.latest() is None

    dashboard.refresh_dashboard(versions, emails)
    output_dir = Path(versions.latest())
    assert sum(child.is_dir() for child in output_dir.iterdir()) == 10
    for name in ("volume_by_date", "volume_by_date_folder"):
        expected_df = getattr(reports, name)(emails).withColumnRenamed(
            "email_count", "Email Count"
        )
        assert_results_equal(spark.read.parquet(f"{output_dir}/{name}"), expected_df)
    assert (
        spark.read.parquet(f"{output_dir}/avg_response_time_by_folder_date").columns[-1]
        == "Avg. Response Time (min)"
    )
    [summary_path] = output_dir.glob("folder_summary/*.csv")
    assert list(csv.reader(summary_path.read_text().splitlines())) == [
        [
            "Folder",
            "Total Emails",
            "Responded Emails",
            "Avg. Response Time (min)",
            "Response Rate (%)",
        ],
        ["Inbox", "5", "4", "15.0", "80.0"],
        ["Notices", "2", "", "0.0", "0.0"],
        ["Support", "1", "1", "30.0", "100.0"],
    ]


def test_daily_report_handles_skipped_repeated_and_stale_loads(
    spark, warehouse, awkward_dir
):
    emails_df = read_input(spark, awkward_dir, "email_group")
    for day in (5, 20, 20, 10, 32):
        dashboard.update_daily_report_incrementally(
            warehouse.daily_report,
            emails_df,
            F.datediff("loaded_on", F.lit("2024-02-29")),
            day,
        )
    expected_df = reports.aggregate_daily_facts(
        emails_df, threads.response_seconds(emails_df)
    )
    assert sorted_rows(
        warehouse.daily_report.read(), *expected_df.columns
    ) == sorted_rows(expected_df)


def test_daily_report_counts_new_emails_for_already_processed_date(spark, warehouse):
    for email_id, day in [("a", 2), ("b", 2), ("c", 3)]:
        email = make_stored_email(
            email_id, "t", "2024-04-01 10:00", loaded_on=date(2024, 4, day)
        )
        warehouse.messages.append(create_df(spark, schemas.MESSAGES, [email]))
        dashboard.update_stored_daily_report(warehouse)
    assert sorted_rows(
        warehouse.daily_report.read(), "total_emails", "responded_emails"
    ) == [(3, 3)]


def test_selection_filters_apply_to_every_chart(spark, emails, tmp_path):
    data_dir = write_tables(tmp_path, {"email_group": HISTORY})
    day = date(2024, 3, 2)
    selection = Selection(start=day, folders=["Support"])
    assert sorted_rows(
        report_queries.publish_dashboard_charts(spark, data_dir, selection)
    ) == [
        (
            "avg_response_time_by_folder_date",
            "Support",
            day,
            "Avg. Response Time (min)",
            30,
        ),
        ("responded_by_date_folder", "Support", day, "Responded Emails", 1),
        ("response_rate_by_folder", "Support", None, "Response Rate (%)", 100),
        ("response_rate_by_folder_date", "Support", day, "Response Rate (%)", 100),
        ("volume_by_date", None, day, "Email Count", 1),
        ("volume_by_date_folder", "Support", day, "Email Count", 1),
    ]
    for name, chart_df in reports.build_chart_tables(
        reports.compute_selection_facts(emails, selection)
    ).items():
        assert_results_equal(
            getattr(report_queries, name)(spark, data_dir, selection), chart_df
        )
    assert report_queries.publish_dashboard_charts(
        spark, data_dir, Selection(folders=[])
    ).isEmpty()
