"""Tests for the built-in corpus queries and the pipeline on sample, edge-case and empty tables."""

from pathlib import Path
from zlib import crc32

import duckdb
import pytest

import corpus_pipeline
from quaydesk.llm import cli, queries, queries_sql
from quaydesk.session import stored
from tests.llm.corpora import to_multiset

PIECE_SCHEMA = "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint"
SCHEMAS = {
    queries.line_dedup: "doc_id:bigint,n_lines:bigint,n_dropped:bigint,kept_sha256:string",
    queries.licence_scan: "doc_id:bigint,licence:string,category:string,licences:string",
    queries.simhash_dedup: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.exact_dedup: "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
    queries.embedding_dedup: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.substring_dedup: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    queries.sequence_packing: PIECE_SCHEMA,
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint,source:string,"
    "copies:bigint",
    queries.token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.language_id: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double,rejected:boolean",
    corpus_pipeline.run: f"{PIECE_SCHEMA},ids:binary",
}


@pytest.mark.parametrize("query", SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result_with_expected_schema(
    spark, no_corpus_dir, query
):
    result_df = query(spark, no_corpus_dir)
    assert result_df.schema.simpleString() == f"struct<{SCHEMAS[query]}>"
    assert result_df.collect() == []


@pytest.mark.parametrize("folder", ["sample_dir", "corpus_dir"])
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.line_dedup, queries_sql.LINE_DEDUP),
        (queries.exact_dedup, queries_sql.EXACT_DEDUP),
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP),
    ],
    ids=["line_dedup", "exact_dedup", "substring_dedup"],
)
def test_queries_match_reference_sql(spark, request, folder, query, statement):
    data_dir = request.getfixturevalue(folder)
    path = Path(data_dir, "documents.parquet")
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view("documents")
        assert to_multiset(query(spark, data_dir)) == to_multiset(
            connection.sql(statement).fetchall()
        )


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir):
    results = (
        queries.language_id(spark, sample_dir)
        .join(queries.read_documents(spark, sample_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in results
    )
    is_correct = [
        row.lang_pred == row.lang and not row.rejected
        for row in results
        if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_each_pipeline_stage_consumes_previous_stage_output(spark, docs, corpus_dir):
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        input_columns = docs.columns
        docs = stored(stage(spark, docs, corpus_dir), name)
        assert docs.columns == input_columns or name == "sequence_packing"
        stage_outputs[name] = docs.collect()
    filtered, exact_deduped, near_deduped, mixed, pieces = stage_outputs.values()
    assert all(row.text for row in filtered)
    assert set(filtered) > set(exact_deduped) > set(near_deduped) >= set(mixed)
    assert max(to_multiset(mixed).values()) == 2
    assert to_multiset(
        (row.doc_id,) for row in pieces if row.piece == 0
    ) == to_multiset((row.doc_id,) for row in mixed)
    assert all(row.ids_crc32 == crc32(row.ids) for row in pieces)


@pytest.mark.parametrize(
    "query",
    [queries.exact_dedup, queries.sequence_packing],
    ids=lambda query: query.__name__,
)
def test_results_are_unchanged_without_broadcasts_and_after_shuffle_file_loss(
    scattered, corpus_dir, monkeypatch, query
):
    expected = to_multiset(query(scattered, corpus_dir))
    monkeypatch.setattr("quaydesk.llm.frames.MAX_BROADCAST_ROWS", 0)
    result_df = query(scattered, corpus_dir)
    assert to_multiset(result_df) == expected
    spark_env = scattered.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert to_multiset(result_df) == expected


def test_cli_writes_query_result(spark, corpus_dir, tmp_path):
    cli.main(["licence-scan", corpus_dir, str(tmp_path / "found")])
    assert to_multiset(spark.read.parquet(str(tmp_path / "found"))) == to_multiset(
        queries.licence_scan(spark, corpus_dir)
    )
