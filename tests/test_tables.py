"""Tests for stored tables, versioned storage and the shared directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from quaydesk import schemas
from quaydesk.operators.selection import Selection, select_emails
from quaydesk.session import new_shared_path, get_shared_dir
from quaydesk.sources import tables
from quaydesk.sources.files import VersionedStore, Folder
from quaydesk.sources.tables import AppendTable, UpsertTable
from tests.building import create_df, make_stored_email
from tests.comparing import get_physical_plan, sorted_rows, shuffled_subplans

KEY_VALUE_SCHEMA = "key int, value string"


def test_first_write_wins_in_an_append_table(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "t"), KEY_VALUE_SCHEMA, ["key"])
    assert sorted_rows(table.read()) == []
    table.insert_new(create_df(spark, KEY_VALUE_SCHEMA, [(1, "first")]))
    snapshot_df = table.read()
    table.create()
    table.insert_new(create_df(spark, KEY_VALUE_SCHEMA, [(1, "second"), (2, None)]))
    assert sorted_rows(table.read()) == [(1, "first"), (2, None)]
    assert sorted_rows(snapshot_df) == [(1, "first")]


def test_append_does_not_commit_orphaned_task_output(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "t"), KEY_VALUE_SCHEMA, ["key"])
    df = create_df(spark, KEY_VALUE_SCHEMA, [(1, "once")])
    # Simulate a killed append: Hadoop's committer stages completed task output here until job commit.
    df.write.parquet(str(tmp_path / "t/_temporary/0/task_202404020000_0001_m_000000"))
    table.insert_new(df)
    assert sorted_rows(table.read()) == [(1, "once")]


@pytest.mark.parametrize("buckets", [None, 2])
def test_last_write_wins_in_an_upsert_table_across_compactions(
    spark, tmp_path, monkeypatch, buckets
):
    monkeypatch.setattr(tables, "EDITIONS_PER_COMPACTION", 2)
    table = UpsertTable(
        spark, str(tmp_path / "it's a table"), KEY_VALUE_SCHEMA, ["key"], buckets
    )
    expected = {}
    for step in range(5):
        changes = {0: f"step {step}", step + 1: None}
        table.upsert(create_df(spark, KEY_VALUE_SCHEMA, list(changes.items())))
        expected |= changes
        assert sorted_rows(table.read()) == sorted(expected.items())
    assert len(table.superseded()) == 6


def test_compaction_preserves_batches_and_progress_markers_and_supersedes_old_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "EDITIONS_PER_COMPACTION", 3)
    table = AppendTable(spark, str(tmp_path / "t"), KEY_VALUE_SCHEMA, ["key"])
    table.append(create_df(spark, KEY_VALUE_SCHEMA, [(1, None)]), followed=7)
    for key in (2, 3, 4):
        table.append(create_df(spark, KEY_VALUE_SCHEMA, [(key, None)]))
    assert (table.last_batch(), table.mark("followed")) == (4, 7)
    assert sorted_rows(table.read_batches(after=2), "key") == [(3,), (4,)]
    scanned_dirs = {Path(path).parent.name for path in table.read().inputFiles()}
    superseded_dirs = {Path(path).name for path in table.superseded()}
    assert (
        len(scanned_dirs),
        len(superseded_dirs),
        scanned_dirs & superseded_dirs,
    ) == (2, 3, set())


def test_read_after_upsert_does_not_shuffle(scattered, tmp_path):
    table = UpsertTable(
        scattered, str(tmp_path / "t"), KEY_VALUE_SCHEMA, ["key"], buckets=3
    )
    table.upsert(
        create_df(scattered, KEY_VALUE_SCHEMA, [(key, "old") for key in range(20)])
    )
    reopened_table = UpsertTable(
        scattered, table.path, KEY_VALUE_SCHEMA, ["key"], buckets=5
    )
    reopened_table.upsert(create_df(scattered, KEY_VALUE_SCHEMA, [(7, "new")]))
    assert shuffled_subplans(table.read()) == []
    assert sorted_rows(table.read()) == [
        (key, "new" if key == 7 else "old") for key in range(20)
    ]


def test_finding_latest_version_takes_few_lookups(spark, tmp_path, monkeypatch):
    (tmp_path / "_log").mkdir()
    for version in range(1, 3001):
        (tmp_path / "_log" / str(version)).write_text(f'{{"folder": "e{version}"}}')
    lookups, original_has = [], Folder.has
    monkeypatch.setattr(
        Folder,
        "has",
        lambda folder, name: lookups.append(name) or original_has(folder, name),
    )
    assert VersionedStore(spark, str(tmp_path)).latest() == f"{tmp_path}/e3000"
    assert len(lookups) < 30


def test_second_concurrent_commit_fails(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    with pytest.raises(
        FileExistsError
    ), store.publishing(), store.publishing() as first_committed_path:
        pass
    assert store.latest() == first_committed_path


def test_failed_write_preserves_previous_state(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path / "t"), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(1, "kept")]))
    with pytest.raises(Exception, match="halfway"):
        table.replace(
            table.read().withColumn("value", F.raise_error("halfway").cast("string"))
        )
    assert sorted_rows(table.read()) == [(1, "kept")]
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(2, "added")]))
    assert sorted_rows(table.read()) == [(1, "kept"), (2, "added")]


def test_selection_prunes_partitions_and_pushes_down_filters(spark, warehouse):
    emails = [
        make_stored_email("a", None, "2024-01-31"),
        make_stored_email("b", None, "2024-03-02", folder="It's"),
    ]
    warehouse.messages.append(create_df(spark, schemas.MESSAGES, emails))
    selected_df = select_emails(
        warehouse.messages.read(), Selection(date(2024, 3, 2), date(2024, 3, 9))
    )
    filters = {
        line.partition(":")[0]: line
        for line in get_physical_plan(selected_df).splitlines()
    }
    assert "received_month" in filters["PartitionFilters"]
    assert "GreaterThanOrEqual(received_date,2024-03-02)" in filters["PushedFilters"]
    assert (
        sorted_rows(selected_df, "email_id")
        == sorted_rows(warehouse.scan_emails("It's"), "email_id")
        == [("b",)]
    )
    assert warehouse.scan_emails("").count() == warehouse.scan_emails().count() == 2


def test_shared_path_uses_configured_checkpoint_dir(spark):
    assert new_shared_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
