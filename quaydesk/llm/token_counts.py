"""Exact token counts using a two-tier map-side lookup, with no shuffle.

The first tier is a broadcast hash table of token counts for the corpus's most frequent pre-tokens. Misses fall back
to the second tier, a per-worker cache in front of the tokenizer. Neither tier affects the result.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from quaydesk.llm.arrays import iter_slices, sum_segments
from quaydesk.llm.frames import text_or_empty
from quaydesk.llm.pretoken_cache import compute_keys_and_slots
from quaydesk.llm.tokenizing import Encoder, broadcast_tokenizer
from quaydesk.session import stored

TABLE_ENTRIES = 2**17
# A key packs the pre-token and its length into two 64-bit words, so hash collisions cannot cause false hits.
MAX_KEY_BYTES = 15

_SUMMARY_SCHEMA = "pretoken binary, occurrences long"
_SUMMARIES_PER_MERGE = 16


def count_tokens(
    docs: DataFrame, tokenizer_path: str, table_entries: int = TABLE_ENTRIES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, matching the tokenizer library's counts.

    No special tokens are added, and those appearing in a text get the library's default handling. A null text has
    0 bytes and 0 tokens. Rows are counted independently, so null and duplicate IDs need no special handling. The
    broadcast table uses at most ``68 * table_entries`` bytes.
    """
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("bytes"))
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    frequent = find_frequent_pretokens(texts.select("bytes"), tokenizer, table_entries)
    table = docs.sparkSession.sparkContext.broadcast(
        build_hash_table(frequent["pretoken"], frequent["tokens"].to_numpy())
    )
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    return texts.mapInArrow(partial(_count, tokenizer=tokenizer, table=table), schema)


def find_frequent_pretokens(
    texts: DataFrame, tokenizer: Broadcast, entries: int
) -> pa.Table:
    """Return up to ``entries`` of the most frequent short pre-tokens in ``texts``, with token counts in ``tokens``.

    Each task aggregates its texts into at most ``entries`` rows, and these summaries are merged file by file.
    """
    summarise = partial(_count_pretokens, tokenizer=tokenizer, entries=entries)
    summaries = stored(texts.mapInArrow(summarise, _SUMMARY_SCHEMA), "pretokens")
    while (num_rows := summaries.count()) > entries:
        coalesced = summaries.coalesce(-(-num_rows // (entries * _SUMMARIES_PER_MERGE)))
        summaries = stored(
            coalesced.mapInArrow(
                partial(_merge_top_counts, entries=entries), _SUMMARY_SCHEMA
            ),
            "pretokens",
        )
    return summaries.mapInArrow(
        partial(_count_tokens_per_pretoken, tokenizer=tokenizer),
        "pretoken binary, tokens long",
    ).toArrow()


def build_hash_table(
    pretokens: pa.Array, token_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and values of a linear-probing hash table with load factor <= 0.5. Empty slots have key 0."""
    capacity = 2 ** max(2 * len(pretokens) - 1, 1).bit_length()
    keys = np.zeros((capacity, 2), np.uint64)
    values = np.zeros(capacity, np.min_scalar_type(token_counts.max(initial=0)))
    new_keys, slots = compute_keys_and_slots(pretokens, MAX_KEY_BYTES, capacity)
    pending = np.arange(len(pretokens))
    while len(pending):
        candidates = pending[keys[slots[pending], 1] == 0]
        inserted = candidates[np.unique(slots[candidates], return_index=True)[1]]
        keys[slots[inserted]], values[slots[inserted]] = (
            new_keys[inserted],
            token_counts[inserted],
        )
        pending = np.setdiff1d(pending, inserted, assume_unique=True)
        slots[pending] = (slots[pending] + 1) % capacity
    return keys, values


def probe_hash_table(
    pretokens: pa.Array, keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Look up each pre-token in the hash table, returning -1 for misses."""
    query_keys, slots = compute_keys_and_slots(pretokens, MAX_KEY_BYTES, len(values))
    results = np.full(len(pretokens), -1)
    pending = np.arange(len(pretokens))
    while len(pending):
        slot_keys = keys[slots, 1]
        is_hit = (slot_keys == query_keys[pending, 1]) & (
            keys[slots, 0] == query_keys[pending, 0]
        )
        results[pending[is_hit]] = values[slots[is_hit]]
        is_collision = ~is_hit & (slot_keys != 0)
        pending = pending[is_collision]
        slots = (slots[is_collision] + 1) % len(values)
    return results


def _count_pretokens(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, entries: int
) -> Iterator[pa.RecordBatch]:
    def count_occurrences(texts: pa.Array) -> pa.RecordBatch:
        pretokens, indices, _ = Encoder.of_worker(tokenizer).pretokens(texts)
        counts = pa.record_batch(
            {
                "pretoken": pretokens.cast(pa.binary()),
                "occurrences": np.bincount(indices),
            }
        )
        return counts.filter(pc.less_equal(pc.binary_length(pretokens), MAX_KEY_BYTES))

    return _merge_top_counts(
        (
            count_occurrences(texts)
            for batch in batches
            for texts in iter_slices(batch["bytes"])
        ),
        entries,
    )


def _merge_top_counts(
    tallies: Iterable[pa.RecordBatch], entries: int
) -> Iterator[pa.RecordBatch]:
    def merge_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.concat_batches(batches)
        encoded = rows["pretoken"].dictionary_encode()
        sums = np.bincount(
            encoded.indices.to_numpy(), rows["occurrences"].to_numpy()
        ).astype(np.int64)
        top_indices = np.argsort(-sums)[:entries]
        return pa.record_batch(
            {
                "pretoken": encoded.dictionary.take(top_indices),
                "occurrences": sums[top_indices],
            }
        )

    buffer = []
    for batch in tallies:
        buffer.append(batch)
        if sum(map(len, buffer)) > 4 * entries:
            buffer = [merge_batches(buffer)]
    if buffer:
        yield merge_batches(buffer)


def _count_tokens_per_pretoken(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, offsets = Encoder.of_worker(tokenizer).encode_pretokens(batch["pretoken"])
        yield pa.record_batch(
            {"pretoken": batch["pretoken"], "tokens": np.diff(offsets)}
        )


def _count(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, table: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoder = Encoder.of_worker(tokenizer)
        doc_totals = [np.empty(0, np.int64)]
        for texts in iter_slices(batch["bytes"]):
            pretokens, indices, offsets = encoder.pretokens(texts)
            token_counts = probe_hash_table(pretokens, *table.value)
            misses = np.flatnonzero(token_counts < 0)
            token_counts[misses] = np.diff(
                encoder.encode_pretokens(pretokens.take(misses))[1]
            )
            doc_totals.append(sum_segments(token_counts[indices], offsets))
        sizes = pc.binary_length(batch["bytes"]).cast(pa.int64())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": sizes,
                "n_tokens": np.concatenate(doc_totals),
            }
        )
