"""Five-stage pipeline that turns raw documents into packed training sequences, with Parquet intermediates.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the schema of ``docs``. Handling of nulls, duplicate rows and empty tables is defined by the operators.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from quaydesk.llm import queries
from quaydesk.llm.exact_dedup import drop_exact_duplicates
from quaydesk.llm.language_id import drop_low_confidence_languages
from quaydesk.llm.mixing import mix_documents, cyclic_weights
from quaydesk.llm.simhash import drop_near_duplicates
from quaydesk.session import build_session, stored


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with low language confidence, including those whose text is null or has no letters."""
    return drop_low_confidence_languages(docs, queries.build_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return drop_exact_duplicates(docs)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words, preserving document IDs."""
    return mix_documents(
        docs,
        cyclic_weights(queries.SOURCE_WEIGHTS),
        queries.MIX_BUDGET,
        queries.MAX_PASSES,
    )


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack its pieces into training sequences."""
    return queries.build_packed_pieces(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("simhash_dedup", simhash_dedup),
    ("source_mix", source_mix),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    docs = queries.read_documents(spark, sf_dir)
    *preprocessing_stages, (_, packing_stage) = STAGES
    for name, stage in preprocessing_stages:
        docs = stored(stage(spark, docs, sf_dir), name)
    return packing_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the placed pieces")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
