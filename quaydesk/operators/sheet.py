"""Lookups and edits on the shipment sheet, an ordered table with an ``id`` column and arbitrary other columns.

A lookup returns the first row whose ID matches, ignoring case but not whitespace. It adds that row's
``row_pos`` and its ``cells``, as a struct, to each message with an ``entity_id``.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaydesk.functions.text import entity_key, empty_if_null
from quaydesk.operators.intervals import BEGINNING, FOREVER, min_over_covering_intervals
from quaydesk.operators.keyed import first_per_key, build_key_filter, salted_join
from quaydesk.operators.ordering import number_in_groups
from quaydesk.session import checkpointed

# A transform that adds columns, such as a reply, to matched sheet rows before they are joined to messages.
Enrich = Callable[[DataFrame], DataFrame]


def first_entity_per_id(entities: DataFrame) -> DataFrame:
    """Return the first row per ID, with counts of its duplicates and of the duplicates with conflicting values."""
    value_columns = [name for name in entities.columns if name not in ("row_pos", "id")]
    variants = entities.groupBy(
        entity_key(empty_if_null("id")).alias("entity_key"), *value_columns
    ).agg(F.min(F.struct("row_pos", "id")).alias("top"), F.count("*").alias("copies"))
    return (
        variants.groupBy("entity_key")
        .agg(
            F.min(F.struct("top.*", *value_columns, "copies")).alias("winner"),
            F.sum("copies").alias("total"),
        )
        .selectExpr(
            "entity_key",
            "winner.*",
            "total - 1 AS hidden_rows",
            "total - winner.copies AS conflicting_rows",
        )
        .drop("copies")
    )


def apply_sheet_edits(entities: DataFrame, edits: DataFrame) -> DataFrame:
    """Merge edits into the sheet, or into an earlier result of this function, keeping the latest edit per row.

    Rows retain that edit's ``edit_id`` and ``edited_at``, and deleted rows remain as ``is_deleted`` tombstones, so a
    late-arriving older edit cannot overwrite a newer one. Use ``get_active_sheet_rows`` to read the current sheet.
    """
    row_versions = entities.unionByName(edits, allowMissingColumns=True).fillna(
        {"is_deleted": False}
    )
    return first_per_key(
        row_versions, ["row_pos"], [F.desc_nulls_last("edited_at"), F.desc("edit_id")]
    )


def get_active_sheet_rows(merged: DataFrame) -> DataFrame:
    """Return the non-deleted rows from ``apply_sheet_edits``, with each row's latest edit in ``last_edit_id``."""
    return (
        merged.filter("NOT is_deleted")
        .drop("edited_at", "is_deleted")
        .withColumnRenamed("edit_id", "last_edit_id")
    )


@dataclass(frozen=True)
class Sheet:
    """Lookups against a single snapshot of the sheet."""

    entities: DataFrame

    def winners(self) -> DataFrame:
        """Return ``entity_key``, ``row_pos`` and ``cells`` of the first row per ID."""
        cells = F.expr("struct(* EXCEPT (row_pos)) AS cells")
        keyed = self.entities.filter("id IS NOT NULL").select(
            entity_key("id").alias("entity_key"), "row_pos", cells
        )
        return first_per_key(keyed, ["entity_key"], ["row_pos"])

    def keys(self) -> DataFrame:
        """Return ``entity_key`` and ``row_pos`` of the first row per ID, without reading the other columns."""
        return self.entities.groupBy(entity_key("id").alias("entity_key")).agg(
            F.min("row_pos").alias("row_pos")
        )

    def lookup_entities(
        self, messages: DataFrame, enrich: Enrich | None = None
    ) -> DataFrame:
        """Left join each message to its sheet row. ``enrich`` processes each matched row once."""
        keyed_messages = messages.withColumn("entity_key", entity_key("entity_id"))
        sheet_rows = self.winners()
        if enrich:
            sheet_rows = enrich(
                sheet_rows.join(
                    keyed_messages.select("entity_key").distinct(),
                    "entity_key",
                    "left_semi",
                )
            )
        return salted_join(
            keyed_messages, sheet_rows, ["entity_key"], ["email_id"]
        ).drop("entity_key")


@dataclass(frozen=True)
class LiveSheet:
    """Point-in-time sheet lookups as of each message's ``fetched_at``, including edits made at that timestamp."""

    versions: DataFrame

    @classmethod
    def from_edits(cls, entities: DataFrame, edits: DataFrame) -> "LiveSheet":
        """Build the sheet's history (SCD Type 2), with a validity interval for each row version."""
        cells = F.struct(*entities.drop("row_pos").columns).alias("cells")
        history = (
            entities.unionByName(edits.distinct(), allowMissingColumns=True)
            .withColumn(
                "since", F.expr(f"coalesce(unix_micros(edited_at), {BEGINNING})")
            )
            .select("row_pos", "since", "edit_id", "is_deleted", cells)
        )
        # In descending time order, ``previous`` is the start time of the version that superseded this one.
        newest_first = number_in_groups(
            history, "row_pos", [F.desc("since"), F.desc("edit_id")], "since"
        )
        versions = (
            newest_first.withColumns(
                {
                    "key": entity_key("cells.id"),
                    "until": F.coalesce("previous", F.lit(FOREVER)),
                }
            )
            .filter("key IS NOT NULL AND is_deleted IS NOT TRUE")
            .selectExpr(
                "key", "since", "until", "position AS version", "row_pos", "cells"
            )
        )
        return cls(checkpointed(versions))

    def latest(self) -> Sheet:
        """Return a snapshot of the sheet after its latest edit."""
        return Sheet(
            self.versions.filter(F.col("until") == FOREVER).select("row_pos", "cells.*")
        )

    def lookup_entities(
        self, messages: DataFrame, enrich: Enrich | None = None
    ) -> DataFrame:
        """Left join each message to its row as of ``fetched_at``. ``enrich`` processes each matched version once."""
        points = messages.filter("entity_id IS NOT NULL").select(
            entity_key("entity_id").alias("key"),
            F.unix_micros("fetched_at").alias("at"),
            F.col("email_id").alias("point"),
        )
        versions = self.versions.transform(build_key_filter(points, ["key"]))
        # Versions are numbered in sheet order, so the lowest valid version belongs to the first matching row.
        matches = min_over_covering_intervals(
            points, versions.withColumnRenamed("version", "value")
        )
        matches = checkpointed(
            matches.selectExpr("point AS email_id", "value AS version")
        )
        sheet_rows = versions.select("version", "row_pos", "cells")
        if enrich:
            sheet_rows = enrich(
                sheet_rows.join(
                    matches.select("version").distinct(), "version", "left_semi"
                )
            )
        messages_with_version = messages.join(matches, "email_id", "left")
        return salted_join(
            messages_with_version,
            sheet_rows,
            ["version"],
            ["email_id"],
            profile=matches,
        ).drop("version")
