"""Maintain the stored copy of the shipment sheet."""

from pyspark.sql import DataFrame

from quaydesk.operators.sheet import Sheet, apply_sheet_edits, get_active_sheet_rows
from quaydesk.sources.warehouse import Warehouse

SHEET_DATASET = "sheet"


def merge_sheet_edits(
    warehouse: Warehouse, entities: DataFrame, edits: DataFrame
) -> DataFrame:
    """Merge edits into the stored sheet, initially seeded from ``entities``, and return its active rows.

    Edits may arrive out of order, across multiple calls, or more than once. The result is published as a new
    version, so the previous sheet stays readable if the merge is interrupted.
    """
    store = warehouse.editions(SHEET_DATASET)
    latest_dir = store.latest()
    merged = apply_sheet_edits(
        warehouse.spark.read.parquet(latest_dir) if latest_dir else entities, edits
    )
    with store.publishing() as version_dir:
        merged.write.parquet(version_dir)
    return get_active_sheet_rows(
        warehouse.spark.read.schema(merged.schema).parquet(version_dir)
    )


def load_stored_sheet(warehouse: Warehouse) -> Sheet | None:
    """Load the latest merged sheet for lookups, or return ``None`` if no version has been published."""
    latest_dir = warehouse.editions(SHEET_DATASET).latest()
    return (
        Sheet(
            get_active_sheet_rows(warehouse.spark.read.parquet(latest_dir)).drop(
                "last_edit_id"
            )
        )
        if latest_dir
        else None
    )
