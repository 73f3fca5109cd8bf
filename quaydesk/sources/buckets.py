"""Parquet datasets bucketed and sorted by key, so joins on that key do not need to shuffle them.

Spark tracks bucketing only in its catalog. Each call registers an external table and drops it before returning, so
the datasets remain plain files that any session can read.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quaydesk.sources.files import Folder


def repartition_by_bucket(
    df: DataFrame, key_cols: Sequence[str], num_buckets: int
) -> DataFrame:
    """Repartition ``df`` into one partition per bucket. A single bucket needs no shuffle."""
    return (
        df.coalesce(1) if num_buckets == 1 else df.repartition(num_buckets, *key_cols)
    )


def write_bucketed(
    df: DataFrame, path: str, key_cols: Sequence[str], num_buckets: int
) -> None:
    """Write one sorted file per bucket to a new ``path``."""
    writer = (
        repartition_by_bucket(df, key_cols, num_buckets)
        .write.bucketBy(num_buckets, *key_cols)
        .sortBy(*key_cols)
    )
    with _temporary_table(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=Folder(df.sparkSession, path).path
        )


def read_bucketed(
    spark: SparkSession,
    pattern: str,
    schema: str,
    key_cols: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read the directories matching the glob ``pattern``. All must use the given key columns and bucket count."""
    columns = ", ".join(key_cols)
    location = re.sub(r"(['\\])", r"\\\1", Folder(spark, pattern).path)
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet "
            f"CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {num_buckets:d} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


def anti_join_bucketed(
    df: DataFrame, table: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Sort-merge anti-join ``df`` against the bucketed ``table``, with which it must be co-partitioned.

    Implemented as a left outer join because Spark would push a plain anti-join below the repartition of ``df`` and
    then shuffle the table instead.
    """
    existing_keys_df = table.selectExpr(*key_cols, "true AS _present").hint("merge")
    return (
        df.join(existing_keys_df, list(key_cols), "left")
        .filter("_present IS NULL")
        .select(*df.columns)
    )


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"quaydesk_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
