"""Shared Spark helpers for the corpus operators: row keys, materialized steps and size-checked broadcasts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaydesk.operators.components import connected_components
from quaydesk.operators.keyed import salted_join
from quaydesk.session import stored

WHITESPACE = " \t\n\x0b\x0c\r"
NULL_ID_RANK = 2**63 - 1

# A hash table with this many rows and a few numeric columns takes under 100 MB.
MAX_BROADCAST_ROWS = 2**20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def id_to_rank(id_column: str) -> Column:
    """Convert an ID to a non-null numeric sort key, with null IDs sorting last."""
    return F.coalesce(F.col(id_column).cast("long"), F.lit(NULL_ID_RANK))


def rank_to_id(rank_column: str) -> Column:
    """Convert a rank back to its nullable ID."""
    return F.nullif(F.col(rank_column), F.lit(NULL_ID_RANK))


def row_key_columns() -> list[Column]:
    """Return the ``rank`` and ``variant`` keys that join results back to rows, even with null or duplicate IDs."""
    return [
        id_to_rank("doc_id").alias("rank"),
        F.xxhash64(text_or_empty()).alias("variant"),
    ]


def broadcast_if_small(table: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow table if it is small enough. Runs a count unless ``row_count`` is given."""
    return (
        F.broadcast(table)
        if (table.count() if row_count is None else row_count) <= MAX_BROADCAST_ROWS
        else table
    )


def broadcast_or_salted_join(
    df: DataFrame,
    table: DataFrame,
    table_row_count: int,
    join_keys: list[str],
    salt_by: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a narrow table, broadcasting it if it is small enough and salting the hot keys otherwise."""
    if table_row_count <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(table), join_keys, how)
    return salted_join(df, table, join_keys, salt_by, how)


def min_per_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with the minimum value of ``first`` in its connected component."""
    members = stored(
        connected_components(edges).join(nodes.select("node", "first"), "node"),
        "components",
    )
    component_mins = members.groupBy("component").agg(F.min("first").alias("first"))
    return salted_join(
        members.drop("first"), component_mins, ["component"], ["node"]
    ).select("node", "first")
