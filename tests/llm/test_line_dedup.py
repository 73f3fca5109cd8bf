import pytest

from quaydesk.llm.line_dedup import LineHashStore, dedup_batch, dedup_lines
from tests.llm.corpora import to_multiset, create_df, rank


def brute_force(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    first_doc_by_line = {}
    for doc_id, text, *_ in sorted(rows, key=lambda row: rank(row[0])):
        for line in (text or "").split("\n"):
            first_doc_by_line.setdefault(normalize(line), doc_id)
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained = [
            line
            for line in lines
            if len(normalize(line)) < 10 or first_doc_by_line[normalize(line)] == doc_id
        ]
        yield doc_id, "\n".join(retained), len(lines), len(lines) - len(retained)


@pytest.mark.parametrize("batches", [1, 5])
def test_keeps_duplicate_lines_only_in_first_document_for_any_batch_count(
    docs, rows, batches
):
    assert to_multiset(dedup_lines(docs, batches=batches)) == to_multiset(
        brute_force(rows)
    )


def test_hash_store_supports_compaction_reopening_and_idempotent_replay(
    spark, tmp_path
):
    def process_batch(batch_id):
        text = f"the line of batch {batch_id}\nthe line of batch {batch_id - 1}\nTHE LINE OF BATCH 0"
        store = LineHashStore(
            spark, str(tmp_path / "it's runs"), buckets=2 + batch_id, fan_in=2
        )
        return (
            store,
            dedup_batch(
                create_df(spark, [(100 - batch_id, text, None, None)]), store, batch_id
            ).first(),
        )

    assert process_batch(0)[1].n_dropped == 0
    for batch_id, expected_levels in [(1, [1]), (2, [0, 1]), (3, [2]), (2, [2])]:
        store, result = process_batch(batch_id)
        assert result.text == f"the line of batch {batch_id}"
        assert [(run.level, run.buckets) for run in store.live()] == [
            (level, 2) for level in expected_levels
        ]


def test_hash_store_recovers_from_crash_before_compaction_and_shuffles_only_new_batch(
    spark, tmp_path, stop_at
):
    def make_line_hashes(start):
        return spark.range(start, start + 10).selectExpr(
            "unhex(md5(string(id))) AS line_hash", "id AS rank"
        )

    store = LineHashStore(spark, str(tmp_path), fan_in=2)
    store.add(make_line_hashes(0), 0)
    with stop_at(LineHashStore, "_compact"):
        store.add(make_line_hashes(5), 1)
    plan = (
        store.unseen(make_line_hashes(10))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (plan.count("SortMergeJoin"), plan.count("Exchange")) == (2, 1)
    assert sorted(row.rank for row in store.add(make_line_hashes(5), 1).collect()) == [
        10,
        11,
        12,
        13,
        14,
    ]
    assert [run.level for run in store.live()] == [1]
