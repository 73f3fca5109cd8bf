"""Tests for audits and metrics on small tables with hand-computed results, independent of the reference SQL."""

from datetime import date

import pytest

from quaydesk.queries import ingest, sheet, threads, triage
from tests.building import fetch, item, page, make_stored_email, parse_utc, write_tables
from tests.comparing import sorted_rows


@pytest.fixture
def result(spark, tmp_path):
    return lambda query, *columns, **tables: sorted_rows(
        query(spark, write_tables(tmp_path, tables)), *columns
    )


def march(day: int) -> date:
    return date(2024, 3, day)


def test_response_reduces_backlog_of_folder_where_thread_started(result):
    emails = [
        make_stored_email("a1", "a", "2024-03-01 23:00"),
        make_stored_email("b1", "b", "2024-03-01 08:00"),
        make_stored_email("a2", "a", "2024-03-03 01:00", folder="Support"),
        make_stored_email("a3", "a", "2024-03-04 01:00"),
        make_stored_email("loose", None, "2024-03-02"),
    ]
    assert result(threads.response_backlog, email_group=emails) == [
        ("Inbox", march(1), 2, 0, 2),
        ("Inbox", march(3), 0, 1, 1),
    ]


def test_metric_drifts_only_when_first_message_loads_after_first_response(result):
    emails = [
        make_stored_email(f"{thread_id}{n}", thread_id, f"2024-03-05 1{n}:00")
        for thread_id in "ab"
        for n in (1, 2)
    ]
    emails += [
        make_stored_email("a0", "a", "2024-03-01", None, "Support", loaded_on=march(9)),
        make_stored_email("b0", "b", "2024-03-01", loaded_on=march(9)),
        make_stored_email("c1", "c", "2024-03-05"),
        make_stored_email(
            "c0", "c", "2024-03-01", "other@x.example", loaded_on=march(9)
        ),
    ]
    drifted_rows = result(threads.response_metric_drift, email_group=emails)
    assert drifted_rows == [("a", march(5), "a@x.example", "Inbox", None, "Support")]


def test_late_mail_backdates_only_existing_threads_when_strictly_earlier(result):
    emails = [
        make_stored_email("a1", "a", "2024-03-04 10:00", loaded_on=march(5)),
        make_stored_email("b1", "b", "2024-03-05 10:00"),
        make_stored_email("a0", "a", "2024-03-01 23:59", loaded_on=march(9)),
        make_stored_email("b0", "b", "2024-03-05 10:00", loaded_on=march(9)),
        make_stored_email("c0", "c", "2024-03-08 00:00", loaded_on=march(9)),
    ]
    assert result(threads.late_arrivals_by_load, email_group=emails) == [
        (march(5), 2, 0, 1, 0),
        (march(9), 3, 2, 8, 1),
    ]


def test_first_reply_requires_different_non_null_sender(result):
    senders = ["ann@x.example", "ANN@x.example", None, "bo@x.example", "cy@x.example"]
    emails = [
        make_stored_email(f"a{n}", "a", f"2024-03-01 10:0{n}", sender)
        for n, sender in enumerate(senders)
    ]
    emails += [
        make_stored_email(f"b{n}", "b", f"2024-03-01 10:0{n}", sender)
        for n, sender in enumerate(senders[2:])
    ]
    replies = result(threads.first_reply_from_other_sender, email_group=emails)
    assert replies == [("a", "a0", "a3", 180, 2), ("b", "b0", None, None, None)]


def test_change_detection_uses_only_latest_redelivery(result):
    email_ids = ("moved", "blank", "back")
    emails = [
        make_stored_email(email_id, None, "2024-03-01", folder=" inbox", subject="s")
        for email_id in email_ids
    ]
    folders = [
        ("inbox", "d", None, "Posteingang", True, 0),
        ("claims", "d", "inbox", "Claims", False, 1),
    ]
    pages = [
        page(9, [item("moved", subject="s"), item("back", subject="other")], "claims"),
        page(
            1,
            [item("back", subject="s"), item("blank"), item("moved", "no time")],
            run_date=date(2024, 4, 3),
        ),
    ]
    assert result(
        ingest.changed_redeliveries,
        email_group=emails,
        message_pages=pages,
        mail_folders=folders,
    ) == [
        ("blank", "s", "", " inbox", "Inbox", True, False),
        ("moved", "s", "s", " inbox", "Claims", False, True),
    ]


def test_missing_inbox_mail_is_deduplicated_by_first_fetch(result):
    fetches = [
        fetch(1, "stored", ""),
        fetch(2, "Stored", ""),
        fetch(3, "Stored", "", fetched_at=parse_utc("2024-03-01")),
    ]
    emails = [make_stored_email("stored", None, "2024-03-01")]
    missing_summary = result(
        ingest.unstored_inbox_mail, inbox_messages=fetches, email_group=emails
    )
    assert missing_summary == [
        ("desk@x.example", 2, 1, parse_utc("2024-03-20 10:00"), 50)
    ]


def test_reply_is_outdated_only_by_later_status_change_or_deletion(result):
    fetches = [fetch(n, f"m{n}", f"container BOX00{n}") for n in range(1, 5)]
    entities = [(n, f"BOX00{n}", "Loaded", None) for n in range(1, 5)]
    before_reply = parse_utc("2024-03-19")
    after_reply = parse_utc("2024-03-21")
    edits = [
        (1, 1, after_reply, False, "BOX001", "Sunk", None),
        (2, 2, after_reply, True, None, None, None),
        (3, 3, after_reply, False, "BOX003", "Loaded", "another detail"),
        (4, 4, before_reply, False, "BOX004", "Sunk", None),
    ]
    columns = ("email_id", "told_status", "current_status", "change")
    outdated = result(
        sheet.outdated_replies,
        *columns,
        inbox_messages=fetches,
        entities=entities,
        sheet_edits=edits,
    )
    assert outdated == [
        ("m1", "Loaded", "Sunk", "new_status"),
        ("m2", "Loaded", None, "removed"),
    ]


def test_send_audit_reports_each_problem_type(result):
    called_at = parse_utc("2024-03-20")
    send_ok = ("send", 202)
    mark_read_ok = ("mark_read", 200)
    call_log = [
        ("fine", *send_ok),
        ("fine", *mark_read_ok),
        ("twice", *send_ok),
        ("twice", *send_ok),
        ("unflagged", *send_ok),
    ]
    call_log += [
        ("unflagged", "mark_read", 202),
        ("unsent", *mark_read_ok),
        ("never", "send", 200),
        ("never", "send", None),
    ]
    calls = [(call_id, *call, called_at) for call_id, call in enumerate(call_log)]
    assert result(triage.send_audit, mail_calls=calls * 2) == [
        ("never", "never_sent", 0, 0, 2, called_at),
        ("twice", "sent_twice", 2, 0, 0, called_at),
        ("unflagged", "not_flagged", 1, 0, 1, called_at),
        ("unsent", "flagged_unsent", 0, 1, 0, called_at),
    ]
