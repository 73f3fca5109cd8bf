"""Point-in-time lookups against overlapping intervals without a range join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaydesk.operators.ordering import number_rows
from quaydesk.session import checkpointed

# Sentinel bounds for open-ended intervals, in microseconds since the Unix epoch.
BEGINNING = -(2**63)
FOREVER = 2**63 - 1

# Branching factor: blocks at each level are this many times larger than at the level below.
FAN_OUT = 32


def min_over_covering_intervals(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """For each point, return the minimum value among the intervals with the same key that contain it.

    ``points`` has the columns ``key``, ``at`` and a unique ``point``. ``intervals`` has ``key``, ``since``
    (inclusive), ``until`` (exclusive) and a unique ``value``. Returns ``point`` and ``value``; points not
    covered by any interval are omitted.

    A range join would compare every interval with every point of the same key. Instead, points and interval
    endpoints are sorted together and numbered, turning each interval into a span of positions. The work is
    O(n log n) and evenly distributed, even when both inputs are heavily skewed towards one key.
    """
    endpoints = intervals.filter("since < until").selectExpr(
        "key", "explode(array(since, until)) AS at", "value"
    )
    events = endpoints.unionByName(
        points.select("key", "at", "point"), allowMissingColumns=True
    )
    numbered = number_rows(
        events, ["key", "at", F.asc_nulls_first("point"), "value"], "position"
    )
    spans = (
        numbered.filter("point IS NULL")
        .groupBy("value")
        .agg(F.expr("min(position) + 1 AS low"), F.expr("max(position) AS high"))
        .filter("low < high")
    )
    min_values = _min_per_position(checkpointed(spans))
    return (
        numbered.filter("point IS NOT NULL")
        .select("point", "position")
        .join(min_values, "position")
        .drop("position")
    )


def _min_per_position(spans: DataFrame) -> DataFrame:
    """For each position, return the minimum ``value`` among the spans ``[low, high)`` that cover it.

    As in a segment tree, each span is decomposed into the largest aligned blocks that fit. Starting at the top
    level, each block's minimum is propagated down to its child blocks.
    """
    max_span_length = spans.agg(F.expr("max(high - low)")).first()[0] or 0
    block_size = 1
    while block_size * FAN_OUT <= max_span_length:
        block_size *= FAN_OUT
    blocks = _split_into_blocks(spans, block_size)
    while block_size > 1:
        block_size //= FAN_OUT
        child_blocks = _min_per_block(blocks).selectExpr(
            f"explode(sequence(block * {FAN_OUT}, (block + 1) * {FAN_OUT} - 1)) AS block",
            "value",
        )
        blocks = child_blocks.unionByName(_split_into_blocks(spans, block_size))
    return _min_per_block(blocks).withColumnRenamed("block", "position")


def _min_per_block(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy("block").agg(F.min("value").alias("value"))


def _split_into_blocks(spans: DataFrame, block_size: int) -> DataFrame:
    """Return the blocks of ``block_size`` that each span fully covers, unless it also covers their parent block."""
    parent_size = block_size * FAN_OUT
    return (
        spans.selectExpr(
            "value",
            f"(low + {block_size - 1}) div {block_size} AS low",
            f"high div {block_size} AS high",
            f"(low + {parent_size - 1}) div {parent_size} * {FAN_OUT} AS inner_low",
            f"high div {parent_size} * {FAN_OUT} AS inner_high",
        )
        .selectExpr(
            "value",
            """explode(if(inner_low < inner_high,
                          array(array(low, inner_low), array(inner_high, high)),
                          array(array(low, high)))) AS stretch""",
        )
        .filter("stretch[0] < stretch[1]")
        .selectExpr("explode(sequence(stretch[0], stretch[1] - 1)) AS block", "value")
    )
