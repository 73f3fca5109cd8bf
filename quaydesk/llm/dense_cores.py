"""Detect dense cores in large candidate buckets, whose members can be linked without pairwise comparison.

By the triangle inequality, two vectors within half the threshold angle of a centroid are within the threshold angle
of each other. One cosine per member therefore verifies every pair in a core, so the cost of a large group of
near-duplicates is linear in its size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaydesk.operators.keyed import salted_join
from quaydesk.session import stored

# Well above cosine rounding error. Vectors this close to a core's boundary fall back to pairwise comparison.
_COSINE_MARGIN = 1e-9

_BUCKET_KEYS = ["circle", "label", "dimensions"]


def find_cores(
    nodes: DataFrame, buckets: DataFrame, min_cosine: float, min_crowd: int
) -> DataFrame:
    """Return ``node``, ``copies`` and ``core`` for the nodes that belong to a dense core.

    Each node is assigned only to its largest candidate bucket (``circle``), and only if that bucket has more than
    ``min_crowd`` members. The centroid is the mean direction of all nodes assigned to the bucket.
    """
    large_buckets = stored(
        buckets.groupBy("circle").count().filter(F.col("count") > min_crowd),
        "crowded-circles",
    )
    if large_buckets.isEmpty():
        return nodes.selectExpr("node", "copies", "node AS core").limit(0)
    largest_bucket = F.max(F.struct("count", "circle"))["circle"].alias("circle")
    assignments = (
        salted_join(buckets, large_buckets, ["circle"], ["node"], "inner")
        .groupBy("node")
        .agg(largest_bucket)
    )
    candidates = stored(
        nodes.join(assignments, "node").select(
            "node",
            "copies",
            "circle",
            "label",
            F.size("vector").alias("dimensions"),
            _l2_normalize("vector").alias("unit"),
        ),
        "crowds",
    )
    centroids = stored(
        candidates.select(
            *_BUCKET_KEYS, "node", F.posexplode("unit").alias("axis", "value")
        )
        .groupBy(*_BUCKET_KEYS, "axis")
        .agg(F.sum("value").alias("value"), F.min("node").alias("core"))
        .groupBy(*_BUCKET_KEYS, "core")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "value")))["value"].alias(
                "centre"
            )
        ),
        "centres",
    )
    core_threshold = ((1 + min_cosine) / 2) ** 0.5 + _COSINE_MARGIN
    is_in_core = _dot("unit", "centre") > core_threshold * F.sqrt(
        _dot("unit", "unit") * _dot("centre", "centre")
    )
    members = salted_join(
        candidates, centroids, _BUCKET_KEYS, ["node"], "inner"
    ).filter(is_in_core)
    return stored(members.select("node", "copies", "core"), "cores")


def build_core_edges(cores: DataFrame) -> DataFrame:
    """Return each ``node``, its core's ``root``, and the row count of the core's other nodes as ``neighbours``."""
    totals = cores.groupBy("core").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    return salted_join(cores, totals, ["core"], ["node"]).selectExpr(
        "node", "root", "total - copies AS neighbours"
    )


def _dot(a: Column | str, b: Column | str) -> Column:
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def _l2_normalize(vector_column: str) -> Column:
    """Scale a vector to unit length, using ``hypot`` because squaring could overflow or underflow a double."""
    return F.aggregate(
        vector_column,
        F.lit(0.0),
        lambda acc, x: F.hypot(acc, x),
        lambda norm: F.transform(vector_column, lambda x: x / norm),
    )
