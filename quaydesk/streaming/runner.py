"""Helpers for reading file streams, starting streaming queries, and replaying a table as a stream."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quaydesk.session import new_shared_path
from quaydesk.sources.page_files import JSON_OPTIONS

# Without a watermark, state grows with message volume, so store it in RocksDB unless the session overrides this.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    batch_bytes: int | None = None,
) -> DataFrame:
    """Read files arriving in a directory as a streaming DataFrame.

    With ``batch_bytes``, a backlog is processed in batches of about that size, oldest files first. Deduplication
    keeps the first copy of a message to arrive, so in that case files should be written in order of precedence.
    """
    options = JSON_OPTIONS if file_format == "json" else {}
    rate_limit = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return (
        spark.readStream.schema(schema)
        .options(**options, **rate_limit)
        .format(file_format)
        .load(path)
    )


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch, resuming from ``checkpoint_dir``.

    With a trigger interval such as ``"1 minute"``, the query keeps running. Without one, it processes the available
    data and stops. The last batch is retried after a failure, so ``process_batch`` must be idempotent.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch)
    )
    with _temporary_conf_defaults(stream.sparkSession, STATE_DEFAULTS):
        return (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        ).start()


def replay(
    df: DataFrame,
    offset_col: Column,
    num_chunks: int,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Backfill a stream from a stored table, in ascending ranges of the integer column ``offset_col``.

    Each chunk is fully written before the query starts, so rows with the same offset are in the same batch.
    The query stops after each chunk and restarts from its checkpoint.
    """
    spark = df.sparkSession
    landing_dir = new_shared_path(spark, "landing")
    min_offset, max_offset = df.agg(F.min(offset_col), F.max(offset_col)).first()
    if min_offset is None:
        return
    stride = (max_offset - min_offset) // num_chunks + 1
    for lower in range(min_offset, max_offset + 1, stride):
        df.filter(
            offset_col.between(lower, min(lower + stride - 1, max_offset))
        ).write.mode("append").parquet(landing_dir)
        start_query(read_file_stream(spark, landing_dir, df.schema)).awaitTermination()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session config keys, so a query can copy them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
