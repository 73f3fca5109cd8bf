"""Tests for triage runs: the four routing outcomes, custom reader steps and idempotent sends."""

import json
from pathlib import Path

import pytest

from quaydesk import schemas
from quaydesk.operators import routing
from quaydesk.operators import settings as settings_operators
from quaydesk.operators.reading import Reader, make_batch_step
from quaydesk.operators.settings import Settings, SettingsLog
from quaydesk.operators.sheet import Sheet
from quaydesk.plans.triage import (
    publish_snapshot,
    resume_from_call_log,
    run_triage,
    settle_outbox,
    write_outbox,
)
from quaydesk.queries import triage, triage_sql
from quaydesk.session import checkpointed
from tests.building import fetch, create_df, create_inbox_df, parse_utc
from tests.comparing import assert_results_equal, sorted_rows, run_sql, shuffled_columns

FETCHES = [
    fetch(1, "found", "Where is container box001?", subject=None),
    fetch(2, "padded", "Where is container BOX002?"),
    fetch(3, "vague", "When does the vessel leave?"),
    fetch(4, "bill", "<p>Invoice for BOX001</p>", subject="FWD: x"),
    fetch(5, "found", "Fetched again with another text"),
    fetch(6, "nobody", "container BOX001", address=None),
    fetch(7, "read", "container BOX001", is_read=True),
]
HANDLED_EMAIL_IDS = [("bill",), ("found",), ("padded",), ("vague",)]


@pytest.fixture
def inbox(spark):
    return create_inbox_df(spark, FETCHES)


@pytest.fixture
def sheet(spark):
    rows = [
        (1, "BOX001", "Loaded", None),
        (2, "box001", "Hidden", None),
        (3, " BOX002", "Padded", None),
    ]
    return Sheet(create_df(spark, schemas.SHEET, rows))


def assert_handled_once(warehouse):
    for table in (warehouse.decisions, warehouse.outbox, warehouse.read_receipts):
        assert sorted_rows(table.read(), "email_id") == HANDLED_EMAIL_IDS
    assert sorted_rows(warehouse.quarantined_mail.read(), "email_id", "reason") == [
        ("nobody", "missing_sender")
    ]
    assert sorted_rows(publish_snapshot(warehouse), "automated", "forwarded") == [
        (1, 3)
    ]


def test_triage_produces_all_four_routing_outcomes(warehouse, inbox, sheet):
    decisions_df = run_triage(
        warehouse, inbox, sheet, Settings(forward_to="human@x.example")
    )
    assert sorted_rows(
        decisions_df, "email_id", "entity_id", "reason", "recipient", "out_subject"
    ) == [
        ("bill", None, "domain_not_allowed", "human@x.example", "FWD: FWD: x"),
        ("found", "box001", "matched", "c@x.example", "Re: "),
        ("padded", "BOX002", "entity_not_found", "human@x.example", "FWD: Hello"),
        ("vague", None, "no_entity", "human@x.example", "FWD: Hello"),
    ]
    bodies = dict(sorted_rows(warehouse.outbox.read(), "email_id", "body"))
    assert bodies["bill"] == "<p>Invoice for BOX001</p>"
    assert "ID: BOX001\nStatus: Loaded\n\n" in bodies["found"]


def test_empty_domain_allowlist_forwards_all_messages(warehouse, inbox, sheet):
    decisions_df = run_triage(warehouse, inbox, sheet, Settings(allowed_domains=[]))
    assert sorted_rows(decisions_df, "reason") == [("domain_not_allowed",)] * 4


def test_rerun_is_idempotent(warehouse, inbox, sheet):
    run_triage(warehouse, inbox, sheet)
    assert run_triage(warehouse, inbox, sheet).isEmpty()
    write_outbox(warehouse)
    assert_handled_once(warehouse)


@pytest.mark.parametrize(
    ("table", "write"),
    [
        ("decisions", "append"),
        ("outbox", "append"),
        ("read_receipts", "append"),
        ("run_counts", "append"),
    ],
)
def test_rerun_completes_interrupted_run(
    warehouse, inbox, sheet, stop_at, table, write
):
    with stop_at(getattr(warehouse, table), write):
        run_triage(warehouse, inbox, sheet)
    run_triage(warehouse, inbox, sheet)
    assert_handled_once(warehouse)


def test_snapshot_aggregates_runs_limited_by_max_messages(warehouse, inbox, sheet):
    assert [
        run_triage(warehouse, inbox, sheet, max_messages=3).count() for _ in range(2)
    ] == [3, 1]
    assert_handled_once(warehouse)
    [snapshot_file] = Path(warehouse.editions("triage_snapshot").latest()).glob(
        "*.json"
    )
    assert json.loads(snapshot_file.read_text()) == {
        "totals": {"automated": 1, "forwarded": 3},
        "query_breakdown": {"Invoice": 1, "Track and Trace": 2, "Vessel Schedule": 1},
        "allowed_domains": ["Track and Trace", "Vessel Schedule"],
    }


def test_interrupted_run_respects_max_messages(warehouse, inbox, sheet, stop_at):
    with stop_at(warehouse.run_counts, "append"):
        run_triage(warehouse, inbox, sheet, max_messages=2)
    run_triage(warehouse, inbox, sheet, max_messages=2)
    assert sorted_rows(warehouse.decisions.read().groupBy("run_no").count()) == [
        (1, 2),
        (2, 2),
    ]
    assert_handled_once(warehouse)


def test_failed_send_stays_pending_and_unread_until_accepted(
    spark, warehouse, inbox, sheet
):
    def reconcile_outbox(call_log):
        calls = [
            (call_id, *call, parse_utc(f"2024-03-20 {hour}:00"))
            for call_id, (*call, hour) in enumerate(call_log)
        ]
        return settle_outbox(warehouse, create_df(spark, schemas.MAIL_CALLS, calls * 2))

    run_triage(warehouse, inbox, sheet, await_sends=True)
    assert run_triage(warehouse, inbox, sheet).isEmpty()
    call_log = [
        ("found", "send", 202, 10),
        ("bill", "send", None, 12),
        ("bill", "send", 503, 11),
    ]
    call_log += [
        ("vague", "send", 200, 10),
        ("padded", "mark_read", 200, 10),
        ("never queued", "send", 202, 10),
    ]
    pending_df = reconcile_outbox(call_log)
    assert sorted_rows(pending_df, "email_id", "failed_sends", "last_status_code") == [
        ("bill", 2, None),
        ("padded", 0, None),
        ("vague", 1, 200),
    ]
    assert set(sorted_rows(pending_df, "payload_json")) < set(
        sorted_rows(warehouse.outbox.read(), "payload_json")
    )
    assert sorted_rows(warehouse.read_receipts.read(), "email_id") == [("found",)]
    for _ in range(2):
        assert sorted_rows(
            reconcile_outbox([*call_log, ("bill", "send", 202, 13)]), "email_id"
        ) == [("padded",), ("vague",)]
        assert sorted_rows(warehouse.read_receipts.read(), "email_id") == [
            ("bill",),
            ("found",),
        ]


def test_routing_shuffles_body_once_and_never_checkpoints_it(
    scattered, inbox, sheet, monkeypatch
):
    checkpoint_inputs = []
    monkeypatch.setattr(
        routing,
        "checkpointed",
        lambda df: checkpoint_inputs.append(df.select("*")) or checkpointed(df),
    )
    routed_df = routing.route_messages(
        routing.build_routing_queue(checkpointed(inbox)), sheet
    )
    [assessed_df] = checkpoint_inputs
    assert "body" not in set(assessed_df.columns).union(*shuffled_columns(assessed_df))
    assert sum("body" in columns for columns in shuffled_columns(routed_df)) == 1


def test_resume_skips_messages_already_sent_or_marked_read(
    spark, warehouse, inbox, sheet
):
    ts = parse_utc("2024-03-20 11:00")
    call_log = [
        (1, "found", "send", 202, ts),
        (2, "bill", "mark_read", 200, ts),
        (3, "vague", "send", None, ts),
    ]
    for _ in range(2):
        resume_from_call_log(
            warehouse, inbox, create_df(spark, schemas.MAIL_CALLS, call_log), sheet
        )
        assert sorted_rows(warehouse.outbox.read(), "email_id") == [
            ("padded",),
            ("vague",),
        ]
        assert sorted_rows(warehouse.read_receipts.read(), "email_id") == [
            ("found",),
            ("padded",),
            ("vague",),
        ]


def test_custom_reader_steps_run_once_per_eligible_message(
    spark, warehouse, inbox, sheet
):
    row_counters = [spark.sparkContext.accumulator(0) for _ in range(3)]

    def classify(bodies):
        row_counters[0].add(len(bodies))
        return [
            "Track and Trace\n" if "container" in body else "track and trace"
            for body in bodies
        ]

    def extract(bodies):
        row_counters[1].add(len(bodies))
        return bodies.str[-8:-1]

    def compose(rows):
        row_counters[2].add(len(rows))
        return "\t" + rows["status"]

    run_triage(
        warehouse,
        inbox,
        sheet,
        reader=Reader(
            make_batch_step(classify),
            make_batch_step(extract),
            make_batch_step(compose),
        ),
    )
    assert [counter.value for counter in row_counters] == [4, 2, 1]
    assert ("found", "Loaded") in sorted_rows(
        warehouse.outbox.read(), "email_id", "body"
    )


def test_mail_without_a_model_answer_stays_unread(spark, warehouse, inbox, sheet):
    answers_df = create_df(
        spark, schemas.MODEL_ANSWERS, [("vague", "Vessel Schedule", "Box001")]
    )
    run_triage(warehouse, inbox, sheet, reader=Reader.from_answers(answers_df))
    assert sorted_rows(warehouse.read_receipts.read(), "email_id") == [("vague",)]
    assert sorted_rows(warehouse.decisions.read(), "email_id", "row_pos") == [
        ("vague", 1)
    ]


def test_latest_settings_update_resets_omitted_fields_to_defaults(spark):
    updated_at = parse_utc("2024-03-20")
    updates = [
        (1, updated_at, None, "night@x.example", ["Customs"]),
        (2, updated_at, None, None, []),
    ]
    assert SettingsLog(
        create_df(spark, schemas.SETTINGS_UPDATES, updates)
    ).latest() == Settings(allowed_domains=[])
    assert (
        SettingsLog(create_df(spark, schemas.SETTINGS_UPDATES, [])).latest()
        == Settings()
    )


def test_routing_is_unchanged_when_settings_log_exceeds_inline_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(settings_operators, "MAX_INLINE_UPDATES", 2)
    expected = run_sql(triage_sql.TRIAGE_UNDER_CHANGING_SETTINGS, awkward_dir)
    assert_results_equal(
        triage.triage_under_changing_settings(spark, awkward_dir), expected
    )
