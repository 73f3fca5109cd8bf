"""Folder tree traversal that handles arbitrary depth, missing parents and cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaydesk.operators.keyed import salted_join
from quaydesk.session import checkpointed, run_concurrently

_TOP_PARENT = "element_at(chain, -1).parent_id"


def build_ancestor_chains(folders: DataFrame) -> DataFrame:
    """Return each ``folder_id`` with its ``chain``: the folder followed by its distinct ancestors, nearest first.

    Uses pointer jumping: each iteration appends the chain of the first unvisited ancestor, doubling the length,
    so a tree of depth d takes log2(d) iterations. A chain ends at the root, a missing parent or a cycle.
    """
    chains = folders.selectExpr(
        "folder_id",
        "array(struct(folder_id, parent_id, display_name, is_inbox)) AS chain",
        "nullif(parent_id, folder_id) AS next_id",
    )
    while not (unfinished := chains.filter("next_id IS NOT NULL")).isEmpty():
        ancestor_chains = chains.selectExpr(
            "folder_id AS next_id", "chain AS above", "next_id AS beyond"
        )
        extended = (
            salted_join(unfinished, ancestor_chains, ["next_id"], ["folder_id"])
            .selectExpr(
                "folder_id",
                "coalesce(array_union(chain, above), chain) AS chain",
                "beyond",
            )
            .selectExpr(
                "folder_id",
                "chain",
                "if(array_contains(chain.folder_id, beyond), NULL, beyond) AS next_id",
            )
        )
        chains = chains.filter("next_id IS NULL").unionByName(checkpointed(extended))
    return chains.drop("next_id")


def compute_folder_tree_coverage(folders: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each folder's path, depth below the Inbox, and distinct message counts for the folder and its subtree.

    The path is null if the ancestor chain hits a missing parent or a cycle. ``within_reach`` marks the folders
    that can be loaded by name: the Inbox and its direct children.
    """
    counts = messages.groupBy("folder_id").agg(
        F.count_distinct("email_id").alias("email_count")
    )
    # The traversal runs as a series of small jobs, so count the messages concurrently.
    chains, checkpointed_counts = run_concurrently(
        folders.sparkSession,
        lambda: build_ancestor_chains(folders),
        lambda: checkpointed(counts),
    )
    chains_with_counts = checkpointed(
        chains.join(checkpointed_counts, "folder_id", "left")
    )
    subtree_counts = (
        chains_with_counts.filter("email_count > 0")
        .selectExpr("explode(chain.folder_id) AS folder_id", "email_count")
        .groupBy("folder_id")
        .agg(F.sum("email_count").alias("subtree_emails"))
    )
    return (
        chains_with_counts.selectExpr(
            "folder_id",
            f"if({_TOP_PARENT} IS NULL, array_join(reverse(chain.display_name), '/'), NULL) AS path",
            "int(nullif(array_position(chain.is_inbox, true), 0) - 1) AS inbox_depth",
            "array_contains(slice(chain.is_inbox, 1, 2), true) AS within_reach",
            "email_count",
        )
        .join(subtree_counts, "folder_id", "left")
        .fillna(0, ["email_count", "subtree_emails"])
    )
