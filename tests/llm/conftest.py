"""Shared corpus fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpora import generate_edge_case_documents, create_df


@pytest.fixture(scope="session")
def rows():
    return generate_edge_case_documents()


@pytest.fixture(scope="session")
def corpus_dir(spark, rows, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    create_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def docs(spark, corpus_dir):
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


@pytest.fixture(scope="session")
def no_corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no-corpus")
    create_df(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    create_df(
        spark, [], "vec_id long, embedding array<float>, label int"
    ).write.parquet(f"{data_dir}/embeddings.parquet")
    return str(data_dir)
