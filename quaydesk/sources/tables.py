"""Keyed append-only and upsert tables backed by Parquet. Each table supports one writer at a time.

Every write is a numbered *batch*, committed atomically as its own version. A batch can set *marks*: high-water marks
that record how much of an upstream table has been processed, which is all the state a job needs to resume.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quaydesk.operators.keyed import (
    KeyFilter,
    first_per_key,
    is_broadcastable,
    keep_all,
    build_key_filter,
)
from quaydesk.sources.buckets import (
    repartition_by_bucket,
    anti_join_bucketed,
    read_bucketed,
    write_bucketed,
)
from quaydesk.sources.files import VersionedStore, Folder

# Number of versions at one level that are compacted into a single version at the next. This keeps the number of
# versions a read opens logarithmic in the number of batches.
EDITIONS_PER_COMPACTION = 16

BATCH = "_batch"


class Table:
    """A keyed table with a declared schema. A table that was never written reads as empty.

    If ``buckets`` is set, the table is hash-bucketed by key, so a join on the key shuffles only the other side.
    The bucket count is fixed by the first write.
    """

    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        buckets: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self._buckets = buckets

    def create(self) -> None:
        """Create the table if it does not exist."""
        Folder(self.spark, self.path).create()

    def last_batch(self) -> int:
        """Return the latest batch number (1-based), or 0 if nothing has been written."""
        return self._state()["batch"]

    def mark(self, name: str, default: int | None = 0) -> int | None:
        """Return the last committed value of the high-water mark ``name``, or ``default`` if it is unset."""
        return self._state()["marks"].get(name, default)

    def read(self, keep: KeyFilter = keep_all) -> DataFrame:
        """Read the current snapshot, applying the key filter at scan time. Later writes are not visible in it."""
        return self.read_batches(keep=keep).drop(BATCH)

    def read_batches(self, after: int = 0, keep: KeyFilter = keep_all) -> DataFrame:
        """Read rows from batches later than ``after``, with their batch number. Older versions are not scanned."""
        state = self._state()
        df = self._current(
            [
                version
                for version in _get_active_versions(state)
                if version["batch"] > after
            ],
            state,
            keep,
        )
        return df.filter(F.col(BATCH) > after) if after else df

    def read_around(self, batch: DataFrame) -> DataFrame:
        """Read all columns of the stored rows whose keys appear in ``batch``. Other rows may also be returned."""
        existing_df = self.read_batches()
        if self.last_batch() and not is_broadcastable(existing_df):
            existing_df = self.read_batches(keep=build_key_filter(batch, self.key))
        return existing_df.drop(BATCH)

    def aligned(self, df: DataFrame) -> DataFrame:
        """Co-partition ``df`` with the table. Spark might otherwise shuffle the table to match ``df``."""
        num_buckets = self._state()["buckets"]
        return repartition_by_bucket(df, self.key, num_buckets) if num_buckets else df

    def superseded(self) -> list[str]:
        """Return the paths of versions that new reads no longer use, for a retention policy to remove."""
        active = {version["folder"] for version in _get_active_versions(self._state())}
        return [
            f"{self.path}/{v['folder']}"
            for v in self._editions.newest_first()
            if v["folder"] not in active
        ]

    @cached_property
    def _editions(self) -> VersionedStore:
        return VersionedStore(self.spark, self.path)

    def _state(self) -> dict:
        return next(
            self._editions.newest_first(),
            {"batch": 0, "marks": {}, "buckets": self._buckets},
        )

    def _current(
        self, versions: list[dict], state: dict, keep: KeyFilter = keep_all
    ) -> DataFrame:
        schema = f"{self.schema}, {BATCH} int"
        folders = [version["folder"] for version in versions]
        if not folders:
            return self.spark.sql(
                f"SELECT row.* FROM (SELECT cast(NULL AS struct<{schema}>) AS row) WHERE false"
            )
        if state["buckets"]:
            pattern = f"{self.path}/{{{','.join(folders)}}}"
            return keep(
                read_bucketed(self.spark, pattern, schema, self.key, state["buckets"])
            )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return keep(
            reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).drop(
                "edition"
            )
        )

    def _add(
        self, df: DataFrame, marks: dict[str, int], replacing: bool = False
    ) -> None:
        state = self._state()
        active = [] if replacing else _get_active_versions(state)
        state |= {"batch": state["batch"] + 1, "marks": state["marks"] | marks}
        self._publish(
            df.to(StructType.fromDDL(self.schema)).withColumn(
                BATCH, F.lit(state["batch"])
            ),
            state,
            0,
            active,
        )
        self._compact()

    def _compact(self) -> None:
        while True:
            state = self._state()
            active = _get_active_versions(state)
            candidates = [
                version for version in active if version["level"] == active[0]["level"]
            ]
            if len(candidates) < EDITIONS_PER_COMPACTION:
                return
            self._publish(
                self._current(candidates, state),
                state,
                active[0]["level"] + 1,
                active[len(candidates) :],
            )

    def _publish(
        self, df: DataFrame, state: dict, level: int, older: list[dict]
    ) -> None:
        with self._editions.publishing(
            **state | {"level": level, "older": older}
        ) as path:
            if state["buckets"]:
                write_bucketed(df, path, self.key, state["buckets"])
            else:
                output_df = (
                    df.sortWithinPartitions(*self.partition_by, *self.sort_by)
                    if self.sort_by
                    else df
                )
                output_df.write.partitionBy(*self.partition_by).parquet(path)


class AppendTable(Table):
    """An append-only table in which the first write of a key wins."""

    def append(self, df: DataFrame, **marks: int) -> None:
        """Append ``df``. The caller must ensure that its keys are new."""
        self._add(df, marks)

    def unseen(self, df: DataFrame, keys: DataFrame | None = None) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in the table.

        To prune the table scan, pass ``keys``: a cheap-to-compute DataFrame containing every key in ``df``.
        """
        if not self.last_batch():
            return df
        existing_df = self.read() if keys is None else self.read_around(keys)
        return anti_join_bucketed(self.aligned(df), existing_df, self.key)

    def insert_new(self, df: DataFrame, **marks: int) -> None:
        """Insert the rows of ``df`` whose keys are not in the table."""
        self.append(self.unseen(df), **marks)


class UpsertTable(Table):
    """A merge-on-read table in which the last write of a key wins. Reads deduplicate within each bucket."""

    def replace(self, df: DataFrame, **marks: int) -> None:
        """Replace the table's contents with ``df``."""
        self._add(df, marks, replacing=True)

    def upsert(self, df: DataFrame, **marks: int) -> None:
        """Upsert ``df``, which must have one row per key."""
        self._add(df, marks)

    def _current(
        self, versions: list[dict], state: dict, keep: KeyFilter = keep_all
    ) -> DataFrame:
        df = super()._current(versions, state, keep)
        return first_per_key(df, self.key, [F.desc(BATCH)]) if len(versions) > 1 else df


def _get_active_versions(state: dict) -> list[dict]:
    """Return the versions that make up the table, newest first."""
    return (
        [{name: state[name] for name in ("folder", "level", "batch")}, *state["older"]]
        if state["batch"]
        else []
    )
