"""Predefined corpus queries. Each applies one operator, with production settings, to a table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaydesk.llm.embedding_dedup import find_similar_vectors
from quaydesk.llm.exact_dedup import find_exact_duplicates
from quaydesk.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from quaydesk.llm.licence_scan import scan_licences
from quaydesk.llm.line_dedup import dedup_lines
from quaydesk.llm.mixing import plan_mix, cyclic_weights
from quaydesk.llm.packing import pack_documents
from quaydesk.llm.simhash import find_near_duplicates
from quaydesk.llm.substring_dedup import dedup_substrings
from quaydesk.llm.token_counts import count_tokens
from quaydesk.llm.tokenizing import resolve_tokenizer_path
from quaydesk.sources.inputs import repartition_small_scan

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_PASSES = 2
SHINGLE_WORDS, MAX_DIFFERING_BITS = 3, 3


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and any other columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's total and dropped line counts and a hash of the remaining text."""
    deduplicated = dedup_lines(read_documents(spark, data_dir), min_key_length=10)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary licence, its category, and all declared licences."""
    return scan_licences(read_documents(spark, data_dir)).withColumn(
        "licences", F.array_join("licences", ",")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the smallest ID among its near-duplicates."""
    groups = find_near_duplicates(
        repartition_small_scan(read_documents(spark, data_dir)),
        SHINGLE_WORDS,
        MAX_DIFFERING_BITS,
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label neighbour count (cosine threshold 0.98) and its group's canonical vector."""
    return find_similar_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), min_cosine=0.98
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a hash of the remaining bytes."""
    return dedup_substrings(read_documents(spark, data_dir), width=50).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return build_packed_pieces(read_documents(spark, data_dir)).drop("ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix of 1.5 times the corpus size."""
    mix = plan_mix(
        read_documents(spark, data_dir),
        cyclic_weights(SOURCE_WEIGHTS),
        MIX_BUDGET,
        MAX_PASSES,
    )
    return mix.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    counts = count_tokens(
        repartition_small_scan(read_documents(spark, data_dir)),
        resolve_tokenizer_path(COUNTING_TOKENIZER),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability, using a model trained without the 20% holdout set."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(
        repartition_small_scan(docs), build_language_model(docs)
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def build_language_model(docs: DataFrame) -> LanguageModel:
    """Train the language identification model, excluding the 20% holdout set."""
    return train_language_model(docs.filter(F.isnotnull("doc_id") & ~_is_held_out()))


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences and return the pieces with their token ``ids`` and a checksum of them."""
    pieces = pack_documents(
        repartition_small_scan(docs),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        SEQUENCE_TOKENS,
        END_ID,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
