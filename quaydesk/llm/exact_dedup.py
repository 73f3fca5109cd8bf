"""Exact deduplication using an extendible hash index in the shared folder. Runs entirely in the JVM.

Texts are duplicates if they are identical after removing whitespace. The row with the most code points is kept, with
ties broken by the smallest ``doc_id``. Hashes only locate candidates; equality is checked on the bytes.

The index has two tables. ``directory`` maps the leading bits of a hash key to a bucket, which covers a range of
keys. ``buckets`` has one entry per row, written by the task that processes the bucket. Texts with colliding hash
keys are distinguished by their position in the collision ``chain``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quaydesk.llm.frames import (
    WHITESPACE,
    broadcast_if_small,
    row_key_columns,
    text_or_empty,
)
from quaydesk.session import new_shared_path, stored, materialize_to_path

# A key is hot, and is salted across several tasks, if it holds more than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
MIN_ROWS_PER_OWNER = 256
# Beyond this many full buckets, bucket capacity grows instead, which keeps the directory small enough to broadcast.
MAX_FULL_BUCKETS = 2**18


@dataclass(frozen=True)
class IndexLayout:
    """Bucket capacity and hash key width of the index. Neither affects the deduplication result."""

    bucket_keys: int = 1024
    key_bits: int = 63

    def key(self) -> Column:
        """Return the hash key of a row's text, ignoring whitespace."""
        return F.shiftrightunsigned(
            F.xxhash64(_remove_whitespace()), 64 - self.key_bits
        )

    def slot(self, depth: int) -> Column:
        """Return the leading ``depth`` bits of the ``key`` column."""
        return F.shiftrightunsigned("key", self.key_bits - depth)


def find_exact_duplicates(
    docs: DataFrame, layout: IndexLayout = IndexLayout(), folder: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Null, empty and blank texts are treated as equal. Exactly one row per group is ``kept``, even among identical
    rows. Null IDs sort last when breaking ties; if such a row is still kept, its group's ``keep_id`` is null. The
    index is written to ``folder``, which must be unused and defaults to a new path in the shared folder.
    """
    entries = _build_index(
        docs.select("doc_id", "text"), layout, folder, keep_rows=False
    )
    return entries.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, layout: IndexLayout = IndexLayout(), folder: str | None = None
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns."""
    return (
        _build_index(docs, layout, folder, keep_rows=True)
        .filter("kept")
        .select("row.*")
    )


def grow_directory(
    keys: DataFrame, key_count: int, layout: IndexLayout
) -> tuple[DataFrame, int]:
    """Double the directory until no bucket overflows.

    Each doubling splits every slot in two, and both still share a bucket unless it overflowed. Doublings that are
    unavoidable, because the average bucket would overflow, are applied up front. Returns the directory (``slot``,
    ``bucket``, ``local_depth``) and its global depth.
    """
    capacity = max(layout.bucket_keys, key_count // MAX_FULL_BUCKETS)
    depth = max((key_count // capacity).bit_length() - 1, 0)
    directory = keys.sparkSession.range(2**depth).select(
        F.col("id").alias("slot"), F.lit(depth).alias("local_depth")
    )
    while True:
        overflowing_slots = (
            keys.groupBy(layout.slot(depth).alias("slot"))
            .count()
            .filter(F.col("count") > capacity)
        )
        if overflowing_slots.isEmpty():
            break
        directory = directory.join(overflowing_slots, "slot", "left").selectExpr(
            "explode(array(2 * slot, 2 * slot + 1)) AS slot",
            "local_depth + int(count IS NOT NULL) AS local_depth",
        )
        depth += 1
    first_slot = F.expr(
        f"shiftleft(shiftright(slot, {depth} - local_depth), {depth} - local_depth)"
    )
    return directory.withColumn("bucket", first_slot), depth


def _build_index(
    docs: DataFrame, layout: IndexLayout, folder: str | None, keep_rows: bool
) -> DataFrame:
    """Build the index and return its entries. With ``keep_rows``, ``kept`` entries include the full input ``row``."""
    folder = folder or new_shared_path(docs.sparkSession, "hash-index")
    keys = stored(
        docs.groupBy(layout.key().alias("key")).agg(F.count("*").alias("copies")),
        "hash-keys",
    )
    key_count, row_count = keys.selectExpr(
        "count(*)", "coalesce(sum(copies), 0)"
    ).first()
    directory, depth = grow_directory(keys, key_count, layout)
    directory = materialize_to_path(directory, f"{folder}/directory")

    rows_per_salt = max(MIN_ROWS_PER_OWNER, row_count // MAX_HOT_KEYS + 1)
    hot_keys = keys.select(
        "key", F.ceil(F.col("copies") / rows_per_salt).alias("owners")
    ).filter("owners > 1")
    bucketed = (
        docs.select(F.struct("*").alias("row"), layout.key().alias("key"))
        .withColumn("slot", layout.slot(depth))
        .join(broadcast_if_small(directory, 2**depth), "slot", "left")
        .join(F.broadcast(hot_keys), "key", "left")
        .withColumn(
            "salt",
            F.expr(
                "coalesce(1 + pmod(xxhash64(row.doc_id, spark_partition_id()), owners), 0)"
            ),
        )
    )
    entries = _build_collision_chains(bucketed)
    return _reconcile_hot_keys(
        materialize_to_path(
            entries if keep_rows else entries.drop("row"), f"{folder}/buckets"
        )
    )


def _build_collision_chains(bucketed: DataFrame) -> DataFrame:
    """Partition by bucket and salt, number the distinct texts of each key, and select one survivor per text."""
    partitioned = bucketed.repartition("bucket", "salt").select(
        "*", "row.doc_id", "row.text"
    )
    normalized = partitioned.select(
        *("bucket", "salt", "key", "doc_id", "row", *row_key_columns()),
        F.length(text_or_empty()).alias("length"),
        _remove_whitespace().cast("binary").alias("bytes"),
    )
    dedup_window = Window.partitionBy("bucket", "salt", "key", "bytes").orderBy(
        *_survivor_order()
    )
    return (
        normalized.withColumns(_build_survivor_columns(dedup_window, F.lit(1)))
        .withColumn(
            "chain",
            F.dense_rank().over(
                Window.partitionBy("bucket", "salt", "key").orderBy("bytes")
            ),
        )
        .withColumn("text_sha256", F.sha2("bytes", 256))
        .withColumns(
            {
                "row": F.expr("if(kept, row, NULL)"),
                "bytes": F.expr("if(kept AND salt > 0, bytes, NULL)"),
            }
        )
    )


def _reconcile_hot_keys(entries: DataFrame) -> DataFrame:
    """Deduplicate the per-salt survivors of each hot key and update the salted entries with the global result."""
    dedup_window = Window.partitionBy("key", "bytes").orderBy(
        *_survivor_order(), "salt"
    )
    local_survivors = entries.filter("kept AND salt > 0")
    reconciled = local_survivors.withColumns(
        _build_survivor_columns(dedup_window, F.col("group_size"))
    )
    updates = reconciled.select(
        "key",
        "salt",
        "chain",
        F.struct("keep_id", "group_size", "kept").alias("overall"),
    )
    return entries.join(
        broadcast_if_small(updates, local_survivors.count()),
        ["key", "salt", "chain"],
        "left",
    ).withColumns(
        {
            "keep_id": F.expr("if(salt > 0, overall.keep_id, keep_id)"),
            "group_size": F.expr("if(salt > 0, overall.group_size, group_size)"),
            "kept": F.expr("kept AND (salt = 0 OR overall.kept)"),
        }
    )


def _build_survivor_columns(
    dedup_window: WindowSpec, row_count: Column
) -> dict[str, Column]:
    unbounded_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "keep_id": F.first("doc_id").over(unbounded_window),
        "group_size": F.sum(row_count).over(unbounded_window),
        "kept": F.row_number().over(dedup_window) == 1,
    }


def _survivor_order() -> list[Column]:
    return [F.desc("length"), F.asc("rank"), F.asc("variant")]


def _remove_whitespace() -> Column:
    text = text_or_empty()
    for character in WHITESPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text
