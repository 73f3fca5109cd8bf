"""Tests for streaming queries with late data, restarts and replayed micro-batches."""

from datetime import date
from pathlib import Path

import pytest

from quaydesk import schemas
from quaydesk.operators.folders import resolve_folders
from quaydesk.operators.inbox import project_inbox
from quaydesk.operators.sheet import Sheet
from quaydesk.queries import streams, threads_sql
from quaydesk.streaming.alerts import start_send_alerts
from quaydesk.streaming.counts import start_inbox_volume, start_triage_counts
from quaydesk.streaming.ingest import start_ingest, start_response_times
from quaydesk.streaming.runner import read_file_stream
from quaydesk.streaming.triage import start_triage
from tests.building import (
    fetch,
    create_df,
    item,
    page,
    read_table,
    make_stored_email,
    parse_utc,
)
from tests.comparing import sorted_rows, run_sql


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Write input rows and run a stream twice, simulating a failure just before the checkpoint commit."""

    def run_with_replay(schema: str, rows: list, start_query) -> None:
        landing_path = str(tmp_path / "landing")
        create_df(spark, schema, rows).write.mode("append").parquet(landing_path)
        query = start_query(read_file_stream(spark, landing_path, schema))
        query.awaitTermination()
        for commit_file in Path(warehouse.root).glob(
            f"progress/*/commits/*{query.lastProgress.batchId}*"
        ):
            commit_file.unlink()
        replay_query = start_query(read_file_stream(spark, landing_path, schema))
        replay_query.awaitTermination()
        assert replay_query.lastProgress.batchId == query.lastProgress.batchId

    return run_with_replay


def test_ingest_deduplicates_messages_regardless_of_age(spark, warehouse, deliver):
    mailboxes_df = create_df(spark, schemas.MAILBOXES, [("desk@x.example", None, None)])
    folders_df = create_df(
        spark, schemas.FOLDERS, [("inbox", "desk@x.example", None, "Inbox", True, 0)]
    )

    def start_query(pages_df):
        return start_ingest(
            warehouse, pages_df, lambda: resolve_folders(mailboxes_df, folders_df)
        )

    deliver(
        schemas.PAGES,
        [page(1, [item("a", subject="first", conversationId="t"), None])],
        start_query,
    )
    late_items = [
        item("a", subject="again"),
        item("old", "2001-01-01T00:00:00Z", conversationId="t"),
    ]
    deliver(
        schemas.PAGES, [page(2, late_items, run_date=date(2030, 1, 1))], start_query
    )
    assert sorted_rows(warehouse.scan_emails(), "email_id", "subject") == [
        ("a", "first"),
        ("old", ""),
    ]
    assert sorted_rows(warehouse.rejects.read(), "reason") == [("not_an_object",)]
    response_time = parse_utc("2024-04-01 10:00") - parse_utc("2001-01-01")
    assert sorted_rows(warehouse.scan_responses(), "response_time_seconds") == [
        (response_time.total_seconds(),)
    ]


def test_late_first_message_updates_only_response_time(warehouse, deliver):
    def process_email(email_id, received_at, sender):
        email = make_stored_email(email_id, "t", received_at, sender)
        deliver(
            schemas.MESSAGES,
            [email, email],
            lambda emails_df: start_response_times(warehouse, emails_df),
        )
        return sorted_rows(warehouse.scan_responses())

    assert process_email("b", "2024-03-01 10:00", "b@x.example") == []
    assert process_email("c", "2024-03-01 11:00", "c@x.example") == [
        ("t", "b@x.example", "Inbox", 3600.0)
    ]
    assert process_email("a", "2024-03-01 09:59", "a@x.example") == [
        ("t", "b@x.example", "Inbox", 60.0)
    ]


def test_streaming_response_times_match_batch_results(spark, data_dir):
    streamed_df = streams.stream_response_times(spark, data_dir)
    columns = ("thread_id", "response_time_seconds")
    assert sorted_rows(streamed_df, *columns) == sorted_rows(
        run_sql(threads_sql.THREAD_RESPONSE_TIMES, data_dir), *columns
    )
    messages = {
        (row["thread_id"], row["from_email"], row["folder"])
        for row in read_table(data_dir, "email_group")
    }
    assert (
        set(sorted_rows(streamed_df, "thread_id", "from_email", "folder")) <= messages
    )


def test_triage_reloads_sheet_per_batch_and_sends_once(spark, warehouse, deliver):
    sheet_rows = []

    def start_query(fetched_df):
        return start_triage(
            warehouse,
            project_inbox(fetched_df),
            lambda: Sheet(create_df(spark, schemas.SHEET, sheet_rows)),
        )

    deliver(schemas.FETCHED_MAIL, [fetch(1, "a", "container BOX001")], start_query)
    sheet_rows.append((1, "BOX001", "Loaded", None))
    deliver(
        schemas.FETCHED_MAIL,
        [fetch(2, "a", "container BOX001"), fetch(3, "b", "container BOX001")],
        start_query,
    )
    assert sorted_rows(warehouse.outbox.read(), "email_id", "subject") == [
        ("a", "FWD: Hello"),
        ("b", "Re: Hello"),
    ]


def test_triage_counts_accumulate_without_double_counting(spark, warehouse, deliver):
    def start_query(fetched_df):
        return start_triage_counts(
            warehouse,
            project_inbox(fetched_df),
            lambda: Sheet(create_df(spark, schemas.SHEET, [])),
        )

    deliver(
        schemas.FETCHED_MAIL,
        [fetch(2, "a", "invoice"), fetch(1, "a", "customs")],
        start_query,
    )
    assert sorted_rows(warehouse.triage_counts.read(), "domain", "email_count") == [
        ("Customs", 1)
    ]
    deliver(
        schemas.FETCHED_MAIL,
        [fetch(3, "a", "customs"), fetch(4, "b", "customs")],
        start_query,
    )
    assert sorted_rows(warehouse.triage_counts.read(), "domain", "email_count") == [
        ("Customs", 2)
    ]


def test_late_mail_is_counted_in_its_event_time_window(warehouse, deliver):
    def start_query(fetched_df):
        return start_inbox_volume(warehouse, project_inbox(fetched_df))

    deliver(
        schemas.FETCHED_MAIL,
        [fetch(1, "a", ""), fetch(2, "untimed", "", received_at=None)],
        start_query,
    )
    late_fetch = fetch(4, "b", "", is_read=None, fetched_at=parse_utc("2024-09-01"))
    deliver(schemas.FETCHED_MAIL, [fetch(3, "untimed", ""), late_fetch], start_query)
    counts = sorted_rows(
        warehouse.inbox_volume.read(), "hour_start", "email_count", "unread_count"
    )
    assert counts == [(parse_utc("2024-03-20 09:00"), 2, 1)]


def test_alert_is_raised_after_deadline_and_retracted_by_late_mark_read(
    warehouse, deliver
):
    def process_calls(*calls):
        rows = [
            (call_id, email_id, kind, code, parse_utc(f"2024-03-20 {time}"))
            for call_id, email_id, kind, code, time in calls
        ]
        deliver(
            schemas.MAIL_CALLS,
            rows,
            lambda calls_df: start_send_alerts(warehouse, calls_df),
        )
        return sorted_rows(warehouse.send_alerts.read(), "call_id")

    assert (
        process_calls(
            (1, "a", "send", 202, "10:00:00"), (2, "b", "send", 500, "10:05:00")
        )
        == []
    )
    assert process_calls((3, "a", "mark_read", 200, "10:05:01")) == [(1,)]
    assert (
        process_calls(
            (4, "a", "mark_read", 200, "10:05:00"), (1, "a", "send", 202, "10:00:00")
        )
        == []
    )
