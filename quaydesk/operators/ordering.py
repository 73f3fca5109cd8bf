"""Distributed row numbering that avoids sending a whole table or group through a single task.

A sort splits the rows into range partitions of similar size, regardless of group boundaries. Rows are numbered
within each partition, and one summary row per partition supplies the offsets and other cross-partition state.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaydesk.session import checkpointed


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive 1-based row numbers. End ``order_by`` with a unique column so ties can be split across partitions."""
    numbered, _ = _number_sorted_runs(df, order_by)
    return numbered.withColumnRenamed("_position", output_col).drop("_run")


def number_in_groups(
    df: DataFrame, key: str, order_by: Sequence[Column | str], lag_col: str
) -> DataFrame:
    """Sort by ``key`` (nulls last), then by ``order_by``, and add row numbers and a lagged value.

    ``position`` is the global row number and ``group_position`` the row number within the key, both 1-based.
    ``previous`` is ``lag_col`` from the preceding row with the same key. Rows with a null key get only ``position``.
    """
    numbered, num_partitions = _number_sorted_runs(
        df, [F.asc_nulls_last(key), *order_by]
    )
    # Only the last group in a partition can continue into the next one, so this has one row per partition.
    partition_boundaries = (
        numbered.filter(f"{key} IS NOT NULL")
        .groupBy("_run")
        .agg(
            F.max(key).alias(key),
            F.expr(f"max_by(_position, struct({key}, -_position)) AS _first"),
            F.expr("max(_position) + 1 AS _piece_start"),
            F.max_by(lag_col, "_position").alias("_carried"),
        )
        .select(
            key,
            "_piece_start",
            "_carried",
            F.min("_first").over(Window.partitionBy(key)).alias("_group_start"),
        )
    )
    local_window = Window.partitionBy("_run", key).orderBy("_position")
    return (
        # Hash partitioning could send several range partitions of a skewed group to the same task.
        numbered.repartitionById(num_partitions, "_run")
        .withColumns(
            {
                "_piece_start": F.first("_position").over(local_window),
                "_lag": F.lag(lag_col).over(local_window),
            }
        )
        .join(F.broadcast(partition_boundaries), [key, "_piece_start"], "left")
        .selectExpr(
            *df.columns,
            "_position AS position",
            f"if({key} IS NULL, NULL, _position - coalesce(_group_start, _piece_start) + 1) AS group_position",
            f"if({key} IS NULL, NULL, if(_position = _piece_start, _carried, _lag)) AS previous",
        )
    )


def _number_sorted_runs(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Return the sorted rows with a partition ID (``_run``) and row number (``_position``), and the partition count.

    Spark picks range boundaries by sampling, so the checkpoint is needed to keep them stable.
    """
    sorted_df = checkpointed(
        df.orderBy(*order_by).withColumns(
            {"_run": F.spark_partition_id(), "_slot": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_run").agg(F.min("_slot"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_position = 1
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = next_position - first_row_id
        next_position += row_count
    offset = F.get(F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), "_run")
    return sorted_df.withColumn("_position", F.col("_slot") + offset).drop(
        "_slot"
    ), len(offsets)
