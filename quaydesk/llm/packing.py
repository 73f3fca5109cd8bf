"""Pack tokenized documents into training sequences, splitting only those that exceed the sequence capacity.

Only the histogram of piece lengths is collected to the driver, which plans a list of slots for each length. Pieces
of each length are indexed using per-task counts, which avoids a sort, and assigned to the slot with the same index.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaydesk.llm.arrays import (
    sizes_to_offsets,
    to_binary_array,
    concat_ranges,
    iter_slices,
)
from quaydesk.llm.frames import broadcast_if_small, text_or_empty
from quaydesk.llm.patterns import MAX_PIECES, PackingPlan, plan_packing
from quaydesk.llm.tokenizing import Encoder, broadcast_tokenizer
from quaydesk.session import stored


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    end_id: int = 1,
    max_pieces: int = MAX_PIECES,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and pack it into a sequence of at most ``capacity`` tokens.

    Only longer rows are split, into full pieces and a remainder. Returns one row per piece with ``doc_id``, ``piece``
    (zero-based), ``start`` in its document, ``length``, ``ids`` (little-endian uint32), ``sequence_id`` and ``offset``.
    Null or empty text produces only the end token. Duplicate rows are packed once per occurrence, and null IDs are
    passed through.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    pieces = stored(
        docs.select("doc_id", text_or_empty().cast("binary").alias("bytes"))
        .mapInArrow(
            partial(
                _tokenize_and_chunk,
                tokenizer=tokenizer,
                capacity=capacity,
                end_id=end_id,
            ),
            f"doc_id {id_type}, piece int, start long, length long, ids binary, number_in_task long",
        )
        .withColumn("task", F.spark_partition_id()),
        "pieces",
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("task"))
    counts = stored(
        pieces.groupBy("length", "task")
        .count()
        .withColumn("before", running_total - F.col("count")),
        "lengths",
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in counts.groupBy("length").sum("count").collect():
        histogram[length] = count
    slot_table = docs.sparkSession.sparkContext.broadcast(
        _build_slot_table(plan_packing(histogram, max_pieces))
    )

    @F.arrow_udf("sequence_id long, offset long")
    def assign_slots(lengths: pa.Array, indices: pa.Array) -> pa.Array:
        return _place(slot_table.value, lengths.to_numpy(), indices.to_numpy())

    return (
        pieces.join(broadcast_if_small(counts.drop("count")), ["length", "task"])
        .withColumn(
            "place", assign_slots("length", F.col("before") + F.col("number_in_task"))
        )
        .select("doc_id", "piece", "start", "length", "ids", "place.*")
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output by ``sequence_id`` into ``ids`` and per-piece ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _tokenize_and_chunk(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    task_histogram = np.zeros(capacity + 1, np.int64)
    for batch in batches:
        row_offset = 0
        for texts in iter_slices(batch["bytes"]):
            ids, offsets = Encoder.of_worker(tokenizer).encode(texts)
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            sizes = np.diff(offsets) + 1
            counts = -(-sizes // capacity)
            row_idx = np.repeat(np.arange(len(texts)), counts)
            piece_idx = concat_ranges(np.zeros_like(counts), counts)
            lengths = np.minimum(sizes[row_idx] - piece_idx * capacity, capacity)
            slice_histogram = np.bincount(lengths, minlength=capacity + 1)
            number_in_task = np.empty_like(lengths)
            number_in_task[np.argsort(lengths, kind="stable")] = concat_ranges(
                task_histogram, slice_histogram
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_offset + row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": to_binary_array(ids, sizes_to_offsets(lengths)).cast(
                        pa.binary()
                    ),
                    "number_in_task": number_in_task,
                }
            )
            task_histogram = task_histogram + slice_histogram
            row_offset = row_offset + len(texts)


def _build_slot_table(plan: PackingPlan) -> np.ndarray:
    """Return the length, piece count, offset, first sequence and first slot per (pattern, length), sorted by length."""
    runs, first_sequence = [], 0
    for pattern, n_sequences in plan:
        offset = 0
        for length, n_pieces in pattern.items():
            runs.append(
                (length, n_pieces, offset, first_sequence, n_pieces * n_sequences)
            )
            offset += length * n_pieces
        first_sequence += n_sequences
    slot_table = np.array(sorted(runs), np.int64).reshape(-1, 5).T.copy()
    slot_table[-1] = sizes_to_offsets(slot_table[-1])[:-1]
    return slot_table


def _place(
    slot_table: np.ndarray, lengths: np.ndarray, indices: np.ndarray
) -> pa.Array:
    slot_lengths, piece_counts, offsets, first_sequences, first_slots = slot_table
    slot = first_slots[np.searchsorted(slot_lengths, lengths)] + indices
    run = np.searchsorted(first_slots, slot, "right") - 1
    sequence_idx, piece_idx = np.divmod(slot - first_slots[run], piece_counts[run])
    columns = [first_sequences[run] + sequence_idx, offsets[run] + piece_idx * lengths]
    return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])
