"""Shipment sheet queries and entity lookups."""

from pyspark.sql import DataFrame, SparkSession

from quaydesk.functions.rules import clean_entity
from quaydesk.operators import sheet, triage_stats
from quaydesk.operators.inbox import deduplicate_fetches
from quaydesk.plans.sheet import merge_sheet_edits
from quaydesk.queries.common import read_inbox, read_live_sheet, read_sheet
from quaydesk.session import checkpointed, new_shared_path
from quaydesk.sources import csv_files
from quaydesk.sources.inputs import read_input
from quaydesk.sources.warehouse import Warehouse

_LOOKUP_COLUMNS = ("email_id", "entity_id", "row_pos", "cells.status", "cells.detail")


def read_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the sheet through CSV, preserving row order and reading every cell as a string."""
    export_path = new_shared_path(spark, "sheet")
    csv_files.write_csv(read_input(spark, data_dir, "entities"), export_path)
    return csv_files.read_entities(spark, export_path)


def first_entity_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sheet by ID, keeping the first row and counting its duplicates.

    ``conflicting_rows`` counts the duplicates whose status or detail differs from the first row.
    """
    return sheet.first_entity_per_id(read_input(spark, data_dir, "entities"))


def apply_sheet_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge inserts, updates and deletes into the stored sheet and return the result.

    The latest edit to each row is applied regardless of arrival order and recorded in ``last_edit_id``.
    """
    entities = read_input(spark, data_dir, "entities")
    edits = read_input(spark, data_dir, "sheet_edits")
    return merge_sheet_edits(Warehouse.scratch(spark, data_dir), entities, edits)


def lookup_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every shipment ID extracted by the language model.

    The lookup is case-insensitive and returns the first matching row. Unmatched IDs are kept, with null sheet columns.
    """
    return (
        read_sheet(spark, data_dir)
        .lookup_entities(_read_extracted_ids(spark, data_dir))
        .select(*_LOOKUP_COLUMNS)
    )


def lookup_in_live_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each extracted ID in the sheet as of its message's first fetch time."""
    fetches = deduplicate_fetches(read_inbox(spark, data_dir)).select(
        "email_id", "fetched_at"
    )
    lookup_requests = checkpointed(
        fetches.join(_read_extracted_ids(spark, data_dir), "email_id")
    )
    return (
        read_live_sheet(spark, data_dir)
        .lookup_entities(lookup_requests)
        .select(*_LOOKUP_COLUMNS)
    )


def missing_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested shipment IDs that have no match in the sheet, so the sheet can be corrected.

    ``padded_row_pos`` identifies a row that contains the ID but fails to match because of surrounding whitespace.
    """
    inquiries = triage_stats.get_shipment_inquiries(read_inbox(spark, data_dir))
    return triage_stats.missing_entities(inquiries, read_sheet(spark, data_dir))


def outdated_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find replies that need a follow-up because the shipment later changed status or was removed from the sheet.

    Each reply is inferred from the sheet row that the built-in rules matched at fetch time.
    """
    inquiries = triage_stats.get_shipment_inquiries(read_inbox(spark, data_dir))
    return triage_stats.outdated_replies(inquiries, read_live_sheet(spark, data_dir))


def _read_extracted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    answers = read_input(spark, data_dir, "model_answers")
    return answers.select(
        "email_id", clean_entity("entity_answer").alias("entity_id")
    ).filter("entity_id IS NOT NULL")
