"""Input readers and setup helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from quaydesk.operators.folders import resolve_folders
from quaydesk.operators.inbox import project_inbox
from quaydesk.operators.sheet import LiveSheet, Sheet
from quaydesk.session import stored
from quaydesk.sources.inputs import read_input, repartition_small_scan
from quaydesk.sources.warehouse import Warehouse


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported pages, repartitioning small scans for parsing."""
    return repartition_small_scan(read_input(spark, data_dir, "message_pages"))


def read_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fetched messages and project them to the inbox schema."""
    return project_inbox(read_input(spark, data_dir, "inbox_messages"))


def read_sheet(spark: SparkSession, data_dir: str) -> Sheet:
    """Read the shipment sheet with no edits applied."""
    return Sheet(read_input(spark, data_dir, "entities"))


def read_live_sheet(spark: SparkSession, data_dir: str) -> LiveSheet:
    """Read the shipment sheet with its edit history."""
    return LiveSheet.from_edits(
        read_input(spark, data_dir, "entities"),
        read_input(spark, data_dir, "sheet_edits"),
    )


def read_resolved_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each mailbox's configured folders and resolve them against its folder tree."""
    mailboxes = read_input(spark, data_dir, "mailboxes")
    folders = read_input(spark, data_dir, "mail_folders")
    return stored(resolve_folders(mailboxes, folders), "folders")


def create_seeded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with its message table seeded from ``email_group``."""
    warehouse = Warehouse.scratch(spark, data_dir)
    warehouse.ensure_tables()
    warehouse.messages.insert_new(read_input(spark, data_dir, "email_group"))
    return warehouse
