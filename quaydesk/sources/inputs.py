"""Input tables, each stored as a Parquet file or directory under a common data directory."""

from pyspark.sql import DataFrame, SparkSession

from quaydesk import schemas

INPUT_SCHEMAS = {
    "email_group": schemas.MESSAGES,
    "message_pages": schemas.PAGES,
    "mailboxes": schemas.MAILBOXES,
    "mail_folders": schemas.FOLDERS,
    "ingest_requests": schemas.INGEST_REQUESTS,
    "inbox_messages": schemas.FETCHED_MAIL,
    "model_answers": schemas.MODEL_ANSWERS,
    "entities": schemas.SHEET,
    "sheet_edits": schemas.SHEET_EDITS,
    "mail_calls": schemas.MAIL_CALLS,
    "triage_settings": schemas.SETTINGS_UPDATES,
}


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def repartition_small_scan(df: DataFrame, slices: int = 1) -> DataFrame:
    """Repartition a scan before expensive processing if it has too few partitions to use the available cores.

    If the scan will be processed in several ``slices``, such as one per day, each slice needs enough partitions.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism * slices
        else df
    )
