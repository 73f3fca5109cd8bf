"""Read and write mail service page exports as directories of JSON Lines files.

Each line holds a page's position in the export and the raw response as a string, so a line with a truncated
response is still valid JSON.
"""

from pyspark.sql import DataFrame, SparkSession

from quaydesk import schemas
from quaydesk.functions.payloads import STRICT_JSON

# Holds the raw text of lines that cannot be parsed.
CORRUPT_RECORD_COLUMN = "damaged_line"
EXPORT_LINE_SCHEMA = f"{schemas.PAGES}, {CORRUPT_RECORD_COLUMN} string"
JSON_OPTIONS = STRICT_JSON | {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}


def write_page_files(pages_df: DataFrame, path: str) -> None:
    """Append pages to an export directory."""
    pages_df.write.mode("append").json(path)


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines from an export directory, including corrupt records."""
    return with_file_names(
        spark.read.schema(EXPORT_LINE_SCHEMA).options(**JSON_OPTIONS).json(path)
    )


def with_file_names(lines_df: DataFrame) -> DataFrame:
    """Add the source file path as ``export_file`` to a batch or streaming file scan."""
    return lines_df.selectExpr("*", "_metadata.file_path AS export_file")


def extract_valid_pages(lines_df: DataFrame) -> DataFrame:
    """Return the page records with a non-null ``page_id``."""
    return lines_df.filter("page_id IS NOT NULL").drop(
        CORRUPT_RECORD_COLUMN, "export_file"
    )


def damaged_lines(lines_df: DataFrame) -> DataFrame:
    """Return invalid lines, deduplicated per file, with a ``reason`` of ``bad_json`` or ``missing_page_id``."""
    text = f"coalesce({CORRUPT_RECORD_COLUMN}, to_json(struct(run_date, user_email, folder_id, page_no, page_json)))"
    invalid_df = lines_df.filter("page_id IS NULL").selectExpr(
        f"sha2(concat(export_file, {text}), 256) AS line_key",
        "export_file",
        f"nvl2({CORRUPT_RECORD_COLUMN}, 'bad_json', 'missing_page_id') AS reason",
        f"{text} AS {CORRUPT_RECORD_COLUMN}",
    )
    return invalid_df.dropDuplicates(["line_key"])


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid pages from an export directory."""
    return extract_valid_pages(read_export_lines(spark, path))
