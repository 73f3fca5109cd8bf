"""Tests for the ingest jobs: stored output, idempotency and recovery from interrupted runs."""

from datetime import date

import pytest

from quaydesk import schemas
from quaydesk.operators import keyed
from quaydesk.operators import pages as page_operators
from quaydesk.operators.folder_tree import compute_folder_tree_coverage
from quaydesk.operators.folders import get_folders_to_load, resolve_folders
from quaydesk.operators.ingest import union_folders
from quaydesk.plans.dashboard import run_morning_report
from quaydesk.plans.ingest import (
    backfill,
    catch_up,
    load_pages,
    quarantine_damaged_lines,
    run_complete_ingest,
    run_daily_ingest,
    serve_requests,
)
from quaydesk.plans.metrics import refresh_stored_metrics
from quaydesk.queries import ingest, ingest_sql
from quaydesk.session import stored
from quaydesk.sources.page_files import (
    read_export_lines,
    read_page_files,
    write_page_files,
)
from quaydesk.sources.tables import Table
from quaydesk.sources.warehouse import Warehouse
from tests.building import RUN_DATE, create_df, item, page, make_stored_email, parse_utc
from tests.comparing import (
    assert_results_equal,
    sorted_rows,
    run_sql,
    shuffled_columns,
    shuffled_subplans,
)

DESK_MAILBOX = "desk@x.example"
FOLDERS = [
    ("inbox", DESK_MAILBOX, None, "Posteingang", True, 0),
    ("support", DESK_MAILBOX, "inbox", "Support", False, 1),
    ("deep", DESK_MAILBOX, "support", "Deep", False, 2),
]
MAILBOXES = [
    (DESK_MAILBOX, "SUPPORT", '[" support ", "Inbox"]'),
    ("lost@x.example", "Deep", None),
]

# The truncated page and the invalid timestamp are deliberate and should be rejected.
PAGES = [
    page(
        1,
        [
            item("both"),
            item("known", subject="changed"),
            item("bad", "2024-02-30T00:00:00Z"),
        ],
    ),
    page(
        2,
        [
            item("both", subject=None),
            item("early", "2024-03-01T09:55:00Z", conversationId="t"),
        ],
        "support",
    ),
    page(3, '{"value": [{"id": "cut', page_no=1),
    page(4, [item("out of reach")], "deep"),
    page(5, [item("tomorrow")], run_date=date(2024, 4, 3)),
]


@pytest.fixture
def pages(spark):
    return create_df(spark, schemas.PAGES, PAGES + PAGES)


@pytest.fixture
def resolved(spark):
    return resolve_folders(
        create_df(spark, schemas.MAILBOXES, MAILBOXES),
        create_df(spark, schemas.FOLDERS, FOLDERS),
    )


@pytest.fixture
def filled(spark, warehouse):
    history = [
        make_stored_email("known", "t", "2024-03-01 10:00", subject="kept"),
        make_stored_email("reply", "t", "2024-03-01 11:00"),
    ]
    warehouse.messages.append(create_df(spark, schemas.MESSAGES, history))
    refresh_stored_metrics(warehouse)
    return warehouse


def assert_day_is_loaded(warehouse):
    assert sorted_rows(warehouse.scan_emails(), "email_id", "folder", "subject") == [
        ("both", " support ", None),
        ("early", " support ", ""),
        ("known", "Inbox", "kept"),
        ("reply", "Inbox", None),
    ]
    assert sorted_rows(warehouse.scan_responses()) == [
        ("t", "a@x.example", "Inbox", 300.0)
    ]
    rejects = sorted_rows(warehouse.rejects.read(), "page_id", "item_pos", "reason")
    assert rejects == [(1, 2, "bad_time"), (3, -1, "bad_json")]
    assert sorted_rows(warehouse.mailbox_errors.read()) == [
        (RUN_DATE, "lost@x.example", 0, "Inbox", "not_found")
    ]


def test_daily_ingest_is_idempotent(filled, pages, resolved):
    for _ in range(2):
        run_daily_ingest(filled, pages, resolved, RUN_DATE)
        assert_day_is_loaded(filled)


@pytest.mark.parametrize(
    ("table", "write"),
    [("messages", "append"), ("rejects", "append"), ("responses", "upsert")],
)
def test_rerun_completes_interrupted_ingest(
    filled, pages, resolved, stop_at, table, write
):
    with stop_at(getattr(filled, table), write):
        run_daily_ingest(filled, pages, resolved, RUN_DATE)
    run_daily_ingest(filled, pages, resolved, RUN_DATE)
    assert_day_is_loaded(filled)


def test_next_daily_run_recovers_missed_metrics_refresh(
    filled, pages, resolved, stop_at
):
    with stop_at(filled.responses, "upsert"):
        run_daily_ingest(filled, pages, resolved, RUN_DATE)
    assert sorted_rows(filled.scan_responses(), "response_time_seconds") == [(3600.0,)]
    run_daily_ingest(filled, pages, resolved, date(2024, 4, 3))
    assert sorted_rows(filled.scan_responses(), "response_time_seconds") == [(300.0,)]


@pytest.mark.parametrize("stopped", [False, True])
def test_backfill_refreshes_metrics_per_day_even_if_next_day_is_loaded(
    spark, filled, resolved, stop_at, stopped
):
    run_dates = [RUN_DATE, date(2024, 4, 3)]
    first_message, *replies = (
        item(f"m{n}", f"2024-03-30T10:0{n}:00Z", conversationId="late")
        for n in (0, 3, 4)
    )
    pages_df = create_df(
        spark,
        schemas.PAGES,
        [page(1, replies), page(2, [first_message], "support", run_date=run_dates[1])],
    )
    if stopped:
        with stop_at(filled.responses, "upsert"):
            backfill(filled, pages_df, resolved, run_dates)
        assert (filled.messages.last_batch(), filled.responses.mark("load")) == (3, 1)
    backfill(filled, pages_df, resolved, run_dates)
    actual = sorted_rows(
        filled.scan_responses(), "thread_id", "folder", "response_time_seconds"
    )
    assert actual == [("late", "Inbox", 180), ("t", "Inbox", 3600)]
    assert filled.scan_emails().count() == 5


def test_catch_up_records_skipped_mailboxes(filled, pages, resolved):
    catch_up(filled, pages.filter("false"), resolved)
    catch_up(filled, pages.filter(pages.run_date == RUN_DATE), resolved)
    assert_day_is_loaded(filled)


@pytest.mark.parametrize("filtered_keys", [0, keyed.MAX_BROADCAST_KEYS])
def test_stale_metrics_are_refreshed_regardless_of_batch_size(
    scattered, filled, resolved, monkeypatch, filtered_keys
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", filtered_keys)
    earlier_items = [
        item(f"m{n}", f"2024-03-30T10:0{n}:00Z", conversationId="lagging")
        for n in range(2)
    ]
    load_pages(
        filled,
        create_df(
            scattered,
            schemas.PAGES,
            [page(9, earlier_items, run_date=date(2024, 4, 1))],
        ),
        resolved,
    )
    run_daily_ingest(
        filled, create_df(scattered, schemas.PAGES, PAGES), resolved, RUN_DATE
    )
    assert sorted_rows(
        filled.scan_responses(), "thread_id", "response_time_seconds"
    ) == [("lagging", 60), ("t", 300)]
    assert filled.scan_emails().count() == 6


@pytest.mark.parametrize("buckets", [1, 3])
def test_incremental_load_does_not_shuffle_stored_history(
    scattered, tmp_path, pages, resolved, monkeypatch, buckets
):
    warehouse = Warehouse(scattered, str(tmp_path), buckets)
    written_dfs = {}
    original_add = Table._add
    run_daily_ingest(warehouse, pages, resolved, RUN_DATE)

    def spy_add(table, df, *args):
        written_dfs[table] = df
        original_add(table, df, *args)

    monkeypatch.setattr(Table, "_add", spy_add)
    run_daily_ingest(warehouse, pages, resolved, date(2024, 4, 3))
    for table in (warehouse.messages, warehouse.responses, warehouse.rejects):
        assert any("/edition=" in path for path in written_dfs[table].inputFiles())
        assert not any(
            "spark_catalog" in subplan
            for subplan in shuffled_subplans(written_dfs[table])
        )
    [message_file] = (
        path
        for path in written_dfs[warehouse.responses].inputFiles()
        if "/email_group/" in path
    )
    assert "edition=0000000002" in message_file


def test_daily_ingest_records_listings_with_missing_pages(spark, warehouse, resolved):
    pages_df = create_df(
        spark,
        schemas.PAGES,
        [page(1, [item("a")], linked=True), page(2, [item("b")], page_no=2)],
    )
    run_daily_ingest(warehouse, pages_df, resolved, RUN_DATE)
    assert sorted_rows(warehouse.broken_listings()) == [
        (RUN_DATE, "inbox", 1),
        (RUN_DATE, "support", 0),
    ]
    assert sorted_rows(warehouse.scan_emails(), "email_id") == [("a",), ("b",)]


def test_complete_ingest_fails_until_all_pages_arrive(spark, warehouse, resolved):
    def run_ingest(page_rows):
        mailboxes_df = create_df(
            spark, schemas.MAILBOXES, [*MAILBOXES, ("idle@x.example", None, "[]")]
        )
        run_complete_ingest(
            warehouse,
            create_df(spark, schemas.PAGES, page_rows),
            mailboxes_df,
            resolved,
            RUN_DATE,
        )
        desk_run, idle_run = sorted_rows(warehouse.ingest_runs.read())
        assert idle_run == ("idle@x.example", RUN_DATE, "loaded", 0, 0)
        return (
            desk_run[2:],
            sorted_rows(warehouse.broken_listings()),
            sorted_rows(warehouse.scan_emails(), "email_id"),
        )

    initial_pages = [
        page(1, [item("retried")]),
        page(2, [item("a")], linked=True),
        page(3, "{}", "support"),
    ]
    assert run_ingest(initial_pages) == (("failed", 1, 0), [(RUN_DATE, "inbox", 1)], [])
    late_pages = [
        page(4, [item("b")], page_no=1),
        page(5, [item("beyond the end")], page_no=2),
    ]
    for _ in range(2):
        assert run_ingest(initial_pages + late_pages) == (
            ("loaded", 0, 2),
            [],
            [("a",), ("b",)],
        )


def test_load_pages_raises_on_missing_batch(warehouse, resolved):
    with pytest.raises(ValueError, match="no batch"):
        load_pages(warehouse, None, resolved)


def test_failed_load_does_not_publish_report(filled, pages, resolved, stop_at):
    with stop_at(filled.messages, "append"):
        run_morning_report(filled, pages, resolved)
    assert filled.editions("morning_report").latest() is None


def test_repeated_requests_do_not_insert_duplicates(spark, filled, pages):
    requested_at = parse_utc("2024-04-02 08:00")
    request_rows = [
        (1, DESK_MAILBOX, requested_at),
        (2, DESK_MAILBOX, requested_at),
        (3, "lost@x.example", requested_at),
        (4, None, requested_at),
    ]
    requests_df = create_df(spark, schemas.INGEST_REQUESTS, request_rows)
    input_dfs = (
        requests_df,
        pages,
        create_df(spark, schemas.MAILBOXES, MAILBOXES),
        create_df(spark, schemas.FOLDERS, FOLDERS),
    )
    for inserted_count in (2, 0):
        assert sorted_rows(serve_requests(filled, *input_dfs)) == [
            (1, "done", "support", 2, 0, inserted_count),
            (2, "done", "support", 2, 0, 0),
            (3, "folder_not_found", None, 0, 0, 0),
            (4, "unknown_mailbox", None, 0, 0, 0),
        ]
    assert sorted_rows(filled.scan_emails("SUPPORT"), "email_id") == [
        ("both",),
        ("early",),
    ]
    assert sorted_rows(filled.scan_responses(), "response_time_seconds") == [(300.0,)]


def test_malformed_export_lines_are_quarantined_once_without_failing_read(
    spark, warehouse, pages, tmp_path
):
    export_dir = tmp_path / "export"
    write_page_files(pages, str(export_dir))
    # Add a synthetic file with one line missing its page ID and one truncated line.
    (export_dir / "cut.json").write_text('{"page_no":3}\n{"page_')
    for _ in range(2):
        assert_results_equal(
            quarantine_damaged_lines(
                warehouse, read_export_lines(spark, str(export_dir))
            ),
            pages,
        )
    quarantined_rows = sorted_rows(
        warehouse.damaged_lines.read(), "reason", "damaged_line"
    )
    assert quarantined_rows == [
        ("bad_json", '{"page_'),
        ("missing_page_id", '{"page_no":3}'),
    ]


def test_large_body_and_duplicate_json_keys_load_with_default_session(
    default_session, tmp_path
):
    large_page = page(
        1,
        [
            item("huge", body={"content": "x" * 25_000_000}),
            item("neighbour", subject=None),
        ],
    )
    duplicate_keys_page = page(
        2,
        '{"value":[{"id":"a","id":"b","receivedDateTime":"2024-04-01T10:00:00Z"}],"x":1,"x":2}',
    )
    write_page_files(
        create_df(default_session, schemas.PAGES, [large_page, duplicate_keys_page]),
        str(tmp_path),
    )
    entries_df = page_operators.explode_pages(
        read_page_files(default_session, str(tmp_path))
    )
    assert sorted_rows(
        entries_df.selectExpr("email_id", "subject", "length(content)", "reason")
    ) == [
        ("b", "", None, None),
        ("huge", "", 25_000_000, None),
        ("neighbour", None, None, None),
    ]


@pytest.mark.parametrize("session", ["spark", "scattered"])
def test_union_folders_filters_before_parsing_and_does_not_shuffle_pages(
    request, session, pages, resolved
):
    request.getfixturevalue(session)
    entries_df = union_folders(
        stored(pages, "pages"), get_folders_to_load(stored(resolved, "folders"))
    )
    plan = entries_df._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan[plan.rindex("from_json") :]
    assert not {"page_json", "content"} & set().union(*shuffled_columns(entries_df))


def test_page_deduplication_excludes_content_from_shuffle_key(pages):
    [shuffle] = shuffled_subplans(
        page_operators.get_delivered_messages(page_operators.explode_pages(pages))
    )
    assert "content" not in shuffle.splitlines()[0]


def test_listing_completeness_across_page_chunks(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(page_operators, "PAGES_PER_STRETCH", 2)
    assert_results_equal(
        ingest.listing_completeness(spark, awkward_dir),
        run_sql(ingest_sql.LISTING_COMPLETENESS, awkward_dir),
    )


def test_folder_tree_coverage_handles_deep_trees_and_cycles(spark):
    chain = [
        (f"c{n}", DESK_MAILBOX, f"c{n - 1}" if n else None, "d", n == 1, 0)
        for n in range(70)
    ]
    cycle = [
        (f"o{n}", DESK_MAILBOX, f"o{(n + 1) % 5}", "o", False, 0) for n in range(5)
    ]
    folders_df = create_df(
        spark,
        schemas.FOLDERS,
        [*chain, *cycle, ("tail", DESK_MAILBOX, "o3", "t", False, 0)],
    )
    emails_df = create_df(
        spark,
        "folder_id string, email_id string",
        [("c69", "a"), ("c69", "a"), ("o0", "b"), ("tail", "c")],
    )
    coverage = {
        row[0]: row[1:]
        for row in sorted_rows(compute_folder_tree_coverage(folders_df, emails_df))
    }
    assert coverage["c0"] == ("d", None, False, 0, 1)
    assert coverage["c2"] == ("d/d/d", 1, True, 0, 1)
    assert coverage["c69"] == ("/".join("d" * 70), 68, False, 1, 1)
    assert coverage["o2"] == (None, None, False, 0, 2)
    assert coverage["tail"] == (None, None, False, 1, 1)
