"""Exact substring deduplication across documents by merging Burrows-Wheeler transforms (BWTs).

A single merge would scan the whole corpus once per byte of window width. Windows are therefore first assigned to
logical partitions (the ``home`` column) that can be merged independently without missing a match:

1. Identical windows have identical anchors. Each block of documents reports its anchors once and gets back those
   shared with another row, each with a partition derived from one of its occurrences.
2. Windows with shared anchors are shuffled to those partitions as passages. A duplicated text maps to one partition,
   so it is shuffled in one piece.
3. The passages of a few partitions are split into shards, whose BWTs are merged. Intervals of rows that share a full
   window identify the earliest document containing it. Text is removed only by this exact byte comparison.
4. A partition too large for one merge is split. The first occurrences from each part are compared in a second pass.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaydesk.llm.anchors import MAX_WIDTH, MIN_WIDTH, find_anchor_segments
from quaydesk.llm.arrays import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    byte_view,
    to_binary_array,
    concat_ranges,
    find_run_starts,
)
from quaydesk.llm.bwt import NO_OWNER, find_min_owners
from quaydesk.llm.frames import broadcast_if_small, row_key_columns, text_or_empty
from quaydesk.operators.keyed import first_per_key, salted_join
from quaydesk.session import stored

BLOCK_BYTES = 2**22
PARTITION_BYTES = 2**20

# Each partition corresponds to a document section of this many bytes. Passages are split at section boundaries.
_SECTION_BYTES = 2**14
_LOW_32_BITS_MASK = 0xFFFFFFFF
_ROW_KEY = ["rank", "variant"]
_MESSAGE_SCHEMA = "block long, bucket long, records binary"
_PASSAGE_SCHEMA = "home long, rank long, variant long, start long, bytes binary"
_MATCH_SCHEMA = "rank long, variant long, start long, end long, unsettled binary"


def dedup_substrings(
    docs: DataFrame,
    width: int = 50,
    block_bytes: int = BLOCK_BYTES,
    home_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Remove every byte covered by a ``width``-byte UTF-8 window that also occurs under a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (zero-based ``start`` and ``end``) and the ``kept``
    bytes for every row. A span may end inside a character, so ``kept`` is binary. Nothing is removed from null or
    short texts. Rows with the same ID are not deduplicated against each other, so duplicate rows get the same result.
    Null IDs sort last. ``block_bytes`` and ``home_bytes`` bound task memory and do not affect the result.
    """
    if not MIN_WIDTH <= width <= MAX_WIDTH:
        raise ValueError(f"width must be between {MIN_WIDTH} and {MAX_WIDTH}.")
    texts = docs.select(
        "doc_id", *row_key_columns(), text_or_empty().cast("binary").alias("bytes")
    )
    passages = stored(
        _find_candidate_passages(texts.drop("doc_id"), width, block_bytes), "passages"
    )
    matches = stored(_find_duplicate_ranges(passages, width, home_bytes), "repeats")
    duplicates = (
        matches.filter("unsettled IS NULL")
        .drop("unsettled")
        .unionByName(_resolve_pending_windows(matches, width))
    )
    gaps_expr = """transform(sequence(0, size(spans)), i -> named_struct(
        'start', coalesce(get(spans, i - 1).end, 0), 'end', coalesce(get(spans, i).start, length(bytes))))"""
    substrings_expr = f"transform({gaps_expr}, gap -> string(substring(bytes, gap.start + 1, gap.end - gap.start)))"
    return texts.join(
        stored(_merge_ranges(duplicates), "spans"), _ROW_KEY, "left"
    ).selectExpr(
        "doc_id",
        "bigint(length(bytes)) AS n_bytes",
        "coalesce(spans, array()) AS spans",
        f"if(spans IS NULL, bytes, binary(concat_ws('', {substrings_expr}))) AS kept",
    )


def _find_candidate_passages(
    texts: DataFrame, width: int, block_bytes: int
) -> DataFrame:
    """Return passages whose anchors also occur in another row, each with its partition in ``home``."""
    row_stats = texts.groupBy(*_ROW_KEY).agg(
        F.max(F.length("bytes")).alias("size"), F.count("*").alias("copies")
    )
    total_bytes, has_duplicate_rows = row_stats.selectExpr(
        "coalesce(sum(size + 16), 0)", "any(copies > 1)"
    ).first()
    if has_duplicate_rows:
        texts = first_per_key(texts, _ROW_KEY, ["rank"])
    num_blocks = total_bytes // block_bytes + 1
    blocks = texts.withColumn("block", F.pmod(F.xxhash64(*_ROW_KEY), F.lit(num_blocks)))
    reports = blocks.groupBy("block").applyInArrow(
        lambda block: _propose_partitions(block, width, num_blocks), _MESSAGE_SCHEMA
    )
    assignments = reports.groupBy("bucket").applyInArrow(
        _assign_partitions, _MESSAGE_SCHEMA
    )
    return (
        blocks.groupBy("block")
        .cogroup(assignments.groupBy("block"))
        .applyInArrow(
            lambda block, partitions: _extract_passages(
                block, partitions, width, num_blocks
            ),
            _PASSAGE_SCHEMA,
        )
    )


def _find_duplicate_ranges(
    passages: DataFrame, width: int, home_bytes: int
) -> DataFrame:
    """Return each row's duplicate ranges, plus pending ranges from split partitions with their ``unsettled`` bytes."""
    partition_sizes = stored(
        passages.groupBy("home").agg(F.sum(F.length("bytes")).alias("size")), "homes"
    )
    # Keep merges small so they fit in the CPU cache.
    num_merges = (
        partition_sizes.selectExpr("coalesce(sum(size), 0)").first()[0]
        * 4
        // home_bytes
        + 1
    )
    split_partitions = partition_sizes.select(
        "home", F.ceil(F.col("size") / home_bytes).alias("parts")
    ).filter("parts > 1")
    salt = F.pmod(F.xxhash64(*_ROW_KEY, "start"), "parts")
    return (
        passages.join(broadcast_if_small(split_partitions), "home", "left")
        .withColumns(
            {
                "merge": F.pmod(F.xxhash64("home", salt), F.lit(num_merges)),
                "split": F.isnotnull("parts"),
            }
        )
        .drop("home", "parts")
        .groupBy("merge")
        .applyInArrow(lambda group: _find_repeats(group, width), _MATCH_SCHEMA)
    )


def _resolve_pending_windows(matches: DataFrame, width: int) -> DataFrame:
    """Return the pending windows that occur under a smaller ID in another part of their split partition."""
    windows = (
        matches.filter("unsettled IS NOT NULL")
        .withColumn(
            "offset", F.explode(F.expr(f"sequence(0, length(unsettled) - {width})"))
        )
        .selectExpr(
            *_ROW_KEY,
            "start + offset AS start",
            f"substring(unsettled, offset + 1, {width}) AS content",
        )
    )
    min_ranks = windows.groupBy("content").agg(F.min("rank").alias("first"))
    duplicates = salted_join(windows, min_ranks, ["content"], ["rank", "start"]).filter(
        "rank > first"
    )
    return duplicates.selectExpr(*_ROW_KEY, "start", f"start + {width} AS end")


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each row's adjacent or overlapping ranges."""
    window_spec = Window.partitionBy(*_ROW_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("span", F.count_if("opens").over(window_spec))
        .groupBy(*_ROW_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*_ROW_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


class _Block:
    """The anchor segments of a block of documents.

    A key packs a bucket with 32 bits of an anchor's hash, and a record packs those bits with a partition ID.
    Key or partition collisions only add extra text to a merge.
    """

    def __init__(self, texts: pa.Table, width: int, buckets: int):
        self.data, text_offsets = byte_view(texts["bytes"])
        self.rows, self.starts, self.windows, anchors = find_anchor_segments(
            self.data, text_offsets, width
        )
        self.offsets = self.starts - text_offsets[self.rows]
        self.keys = (anchors >> 32) % buckets << 32 | anchors & _LOW_32_BITS_MASK


def _propose_partitions(texts: pa.Table, width: int, buckets: int) -> pa.Table:
    """Emit a candidate partition for each key in a block: once, or twice if multiple rows share the key."""
    block = _Block(texts, width, buckets)
    section_ids = (texts["rank"].to_numpy() ^ texts["variant"].to_numpy())[
        block.rows
    ] + block.offsets // _SECTION_BYTES
    order = np.argsort(block.keys)
    keys = block.keys[order]
    rows = block.rows[order]
    partitions = (section_ids.view(np.uint64) * HASH_MULTIPLIER >> 32)[order]
    runs = find_run_starts(keys)
    repeats = 1 + (np.minimum.reduceat(rows, runs) != np.maximum.reduceat(rows, runs))
    keys = np.repeat(keys[runs], repeats)
    partitions = np.repeat(np.minimum.reduceat(partitions, runs), repeats)
    return _pack_messages(
        np.full(len(keys), texts["block"][0].as_py()),
        (keys >> 32).view(np.int64),
        keys << 32 | partitions,
    )


def _assign_partitions(reports: pa.Table) -> pa.Table:
    """For each key reported more than once in a bucket, return its minimum candidate partition to its blocks."""
    blocks, buckets, records = _unpack_messages(reports)
    order = np.argsort(records)
    runs = find_run_starts(records[order] >> 32)
    sizes = np.diff(runs, append=len(records))
    assignments = np.empty_like(records)
    is_shared = np.empty(len(records), bool)
    assignments[order], is_shared[order] = np.repeat(
        records[order[runs]], sizes
    ), np.repeat(sizes > 1, sizes)
    return _pack_messages(blocks[is_shared], buckets[is_shared], assignments[is_shared])


def _extract_passages(
    texts: pa.Table, assignments: pa.Table, width: int, buckets: int
) -> pa.Table:
    block = _Block(texts, width, buckets)
    _, record_buckets, records = _unpack_messages(assignments)
    shared_keys = pa.array(record_buckets.view(np.uint64) << 32 | records >> 32)
    record_indices = pc.index_in(block.keys, shared_keys).fill_null(-1).to_numpy()
    matched = np.flatnonzero(record_indices >= 0)
    partitions = (records[record_indices[matched]] & _LOW_32_BITS_MASK).view(np.int64)
    runs = find_run_starts(
        matched - np.arange(len(matched)),
        partitions,
        block.rows[matched],
        block.offsets[matched] // _SECTION_BYTES,
    )
    first_segments = matched[runs]
    sizes = np.add.reduceat(block.windows[matched], runs) + width - 1
    passages = to_binary_array(
        block.data[concat_ranges(block.starts[first_segments], sizes)],
        sizes_to_offsets(sizes),
    )
    row_keys = {name: texts[name].take(block.rows[first_segments]) for name in _ROW_KEY}
    return pa.table(
        {
            "home": partitions[runs],
            **row_keys,
            "start": block.offsets[first_segments],
            "bytes": passages.cast(pa.binary()),
        }
    )


def _pack_messages(
    blocks: np.ndarray, buckets: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Pack the records of each (block, bucket) pair into one row."""
    runs = find_run_starts(blocks, buckets)
    packed = to_binary_array(records, np.append(runs, len(records))).cast(pa.binary())
    return pa.table({"block": blocks[runs], "bucket": buckets[runs], "records": packed})


def _unpack_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = byte_view(messages["records"])
    blocks, buckets = (
        np.repeat(messages[name].to_numpy(), np.diff(offsets) // 8)
        for name in ("block", "bucket")
    )
    return blocks, buckets, data.view(np.uint64)


def _find_repeats(passages: pa.Table, width: int) -> pa.Table:
    """Find duplicate ranges by merging BWTs. Identical passages are processed once, under their smallest ID."""
    ranks = passages["rank"].to_numpy()
    encoded = passages["bytes"].combine_chunks().dictionary_encode()
    text, offsets = byte_view(encoded.dictionary)
    indices = encoded.indices.to_numpy()
    window_counts = np.diff(offsets) - width + 1
    min_ranks = np.full(len(window_counts), NO_OWNER)
    owners = np.full(len(text), NO_OWNER)
    np.minimum.at(min_ranks, indices, ranks)
    owners[concat_ranges(offsets[:-1], window_counts)] = np.repeat(
        min_ranks, window_counts
    )

    positions = concat_ranges(offsets[indices], window_counts[indices])
    window_rows = np.repeat(np.arange(len(passages)), window_counts[indices])
    is_duplicate = find_min_owners(text, owners, width)[positions] < ranks[window_rows]
    runs = find_run_starts(window_rows, is_duplicate)
    sizes = np.diff(runs, append=len(positions)) + width - 1
    should_emit = is_duplicate[runs] | passages["split"].to_numpy()[window_rows[runs]]
    runs = runs[should_emit]
    sizes = sizes[should_emit]

    rows = window_rows[runs]
    pending_sizes = np.where(is_duplicate[runs], 0, sizes)
    starts = (
        passages["start"].to_numpy()[rows] + positions[runs] - offsets[indices[rows]]
    )
    pending_bytes = to_binary_array(
        text[concat_ranges(positions[runs], pending_sizes)],
        sizes_to_offsets(pending_sizes),
    ).cast(pa.binary())
    pending = pc.if_else(is_duplicate[runs], None, pending_bytes)
    row_keys = {name: passages[name].take(rows) for name in _ROW_KEY}
    return pa.table(
        {**row_keys, "start": starts, "end": starts + sizes, "unsettled": pending}
    )
