"""Cross-document line deduplication, backed by levelled sorted runs of line hashes (an LSM-style store).

A line's dedup key is the line with surrounding whitespace trimmed and A-Z lowercased. Lines with a given key are
all kept in the first document that contains it and dropped from later ones. Lines with short keys are never dropped.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import pairwise, takewhile
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaydesk.llm.frames import NULL_ID_RANK, WHITESPACE, row_key_columns, text_or_empty
from quaydesk.session import new_shared_path, stored
from quaydesk.sources.buckets import anti_join_bucketed, read_bucketed, write_bucketed
from quaydesk.sources.files import VersionedStore

MIN_KEY_LENGTH = 10


@dataclass(frozen=True)
class SortedRun:
    """A table of each ``line_hash`` and the ``rank`` of its first document, bucketed and sorted by hash."""

    folder: str
    batch: int
    level: int
    buckets: int


class LineHashStore:
    """Stores previously seen line hashes as immutable sorted runs in a folder. Assumes a single writer.

    Each batch adds a level-0 run, and every ``fan_in`` runs at a level are compacted into one at the next, so a
    batch is joined against a logarithmic number of runs. Only the batch is shuffled, as the runs are bucketed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        fan_in: int = 3,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2.")
        self._spark = spark
        self._editions = VersionedStore(spark, folder)
        self._fan_in = fan_in
        requested_buckets = buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        self._buckets = next((run.buckets for run in self.live()), requested_buckets)

    def live(self) -> list[SortedRun]:
        """Return the live runs, newest first."""
        return next(self._history(), [])

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return the hashes in ``lines`` that are not in any run, each with its minimum ``rank``."""
        hashes = (
            lines.groupBy("line_hash")
            .agg(F.min("rank").alias("rank"))
            .repartition(self._buckets, "line_hash")
        )
        for run in self.live():
            hashes = anti_join_bucketed(hashes, self._read(run), ["line_hash"])
        return hashes

    def add(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Write the unseen hashes as the run for ``batch_id`` and return them.

        Batch IDs must be ascending. The write is idempotent: replaying a batch adds nothing.
        """
        recent_runs = takewhile(
            lambda run: run.batch >= batch_id,
            (latest for latest, *_ in self._history()),
        )
        if not (
            batch_run := next(
                (run for run in recent_runs if (run.batch, run.level) == (batch_id, 0)),
                None,
            )
        ):
            batch_run = self._write(self.unseen(lines), batch_id, 0, self.live())
        self._compact()
        return self._read(batch_run)

    def _compact(self) -> None:
        while True:
            live_runs = self.live()
            lowest_level_runs = [
                run for run in live_runs if run.level == live_runs[0].level
            ]
            if len(lowest_level_runs) < self._fan_in:
                return
            merged = reduce(DataFrame.unionByName, map(self._read, lowest_level_runs))
            self._write(
                merged,
                live_runs[0].batch,
                live_runs[0].level + 1,
                live_runs[len(lowest_level_runs) :],
            )

    def _history(self) -> Iterator[list[SortedRun]]:
        """Yield the live runs as of each write, newest version first."""
        for entry in self._editions.newest_first():
            older_runs = entry.pop("older")
            yield [SortedRun(**run) for run in (entry, *older_runs)]

    def _write(
        self, hashes: DataFrame, batch_id: int, level: int, older_runs: list[SortedRun]
    ) -> SortedRun:
        metadata = {
            "batch": batch_id,
            "level": level,
            "buckets": self._buckets,
            "older": list(map(asdict, older_runs)),
        }
        with self._editions.publishing(**metadata) as path:
            write_bucketed(hashes, path, ["line_hash"], self._buckets)
        return self.live()[0]

    def _read(self, run: SortedRun) -> DataFrame:
        path = f"{self._editions.path}/{run.folder}"
        return read_bucketed(
            self._spark,
            path,
            "line_hash binary, rank bigint",
            ["line_hash"],
            run.buckets,
        )


def dedup_lines(
    docs: DataFrame, min_key_length: int = MIN_KEY_LENGTH, batches: int = 4
) -> DataFrame:
    """Drop each line whose key also occurs in a document with a smaller ``doc_id``.

    Returns ``doc_id``, the remaining ``text``, ``n_lines`` and ``n_dropped`` for every row. The corpus is loaded into
    a new store in ``batches`` ID ranges; the batch count does not affect the result. Null or empty text counts as one
    empty line. Rows with the same ID are not deduplicated against each other, so duplicate rows get the same result.
    Rows with a null ID rank last.
    """
    store = LineHashStore(
        docs.sparkSession, new_shared_path(docs.sparkSession, "line-runs")
    )
    lines = stored(_hash_lines(docs, min_key_length), "lines")
    fractions = [i / batches for i in range(1, batches + 1)]
    quantiles = lines.agg(F.percentile_approx("rank", fractions)).first()[0] or []
    bounds = [None, *sorted({*quantiles[:-1], NULL_ID_RANK})]
    first_occurrences = []
    for batch_id, (lower_bound, upper_bound) in enumerate(pairwise(bounds)):
        remaining = (
            lines if lower_bound is None else lines.filter(F.col("rank") > lower_bound)
        )
        first_occurrences.append(
            store.add(remaining.filter(F.col("rank") <= upper_bound), batch_id)
        )
    return _keep_first_occurrences(
        docs, lines, reduce(DataFrame.unionByName, first_occurrences)
    )


def dedup_batch(
    docs: DataFrame,
    store: LineHashStore,
    batch_id: int,
    min_key_length: int = MIN_KEY_LENGTH,
) -> DataFrame:
    """Deduplicate one incremental batch as in ``dedup_lines``, with earlier batches taking precedence.

    Idempotent for a given ``batch_id``, so it is safe to use in ``foreachBatch``.
    """
    lines = stored(_hash_lines(docs, min_key_length), "lines")
    return _keep_first_occurrences(docs, lines, store.add(lines, batch_id))


def _hash_lines(docs: DataFrame, min_key_length: int) -> DataFrame:
    """Return the position and key hash (SHA-256 truncated to 128 bits) of each line whose key is long enough."""
    lines = docs.select(
        *row_key_columns(), F.split(text_or_empty(), "\n").alias("lines")
    )
    lines = lines.select(
        "rank", "variant", F.posexplode_outer("lines").alias("line_no", "line")
    )
    stripped = F.btrim("line", F.lit(WHITESPACE))
    # lower() is much faster than translate(), but it also lowercases non-ASCII letters, so use it only on ASCII lines.
    key = F.when(
        F.length(stripped) == F.octet_length(stripped), F.lower(stripped)
    ).otherwise(F.translate(stripped, ascii_uppercase, ascii_lowercase))
    line_hash = F.unhex(F.substring(F.sha2(key, 256), 1, 32)).alias("line_hash")
    return lines.filter(F.length(stripped) >= min_key_length).select(
        "rank", "variant", "line_no", line_hash
    )


def _keep_first_occurrences(
    docs: DataFrame, lines: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    # Including rank in the join key avoids skew: a line common to every document is spread across all tasks.
    duplicates = lines.join(first_occurrences, ["line_hash", "rank"], "left_anti")
    dropped_by_row = duplicates.groupBy("rank", "variant").agg(
        F.sort_array(F.collect_set("line_no")).alias("dropped")
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda index: F.col("lines")[index]), "\n"
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"), *row_key_columns())
        .join(stored(dropped_by_row, "dropped-lines"), ["rank", "variant"], "left")
        .withColumn("lines", F.split("text", "\n"))
        .select(
            "doc_id",
            F.when(F.isnull("dropped"), F.col("text"))
            .otherwise(deduplicated_text)
            .alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            F.coalesce(F.array_size("dropped"), F.lit(0))
            .cast("long")
            .alias("n_dropped"),
        )
    )
