"""Read and write CSV files with a header row, for shipment sheet exports and human-readable reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaydesk.operators.ordering import number_rows
from quaydesk.session import checkpointed

# Use spreadsheet-compatible RFC 4180 quoting and preserve whitespace. Unless charToEscapeQuoteEscaping is set,
# the parser defaults it to NUL and drops that character from the data.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Cells may contain newlines, so files are not splittable. Keep them small, since a single task reads each one.
ROWS_PER_FILE = 250_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of CSV files."""
    df.write.options(
        **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_entities(spark: SparkSession, path: str) -> DataFrame:
    """Read a sheet export as ``row_pos`` followed by string columns, with blank cells as empty strings.

    Column names come from the header, which must include ``id`` (case-insensitive). If there is no ``row_pos``
    column, rows are numbered by file name and then line order.
    """
    raw_df = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False
    ).csv(path)
    header = [
        name.lower() if name.lower() in ("id", "row_pos") else name
        for name in raw_df.columns
    ]
    if "id" not in header:
        raise ValueError(
            f"The sheet at {path} has no ID column; its header is {raw_df.columns}."
        )
    if "row_pos" in header:
        sheet_df = raw_df.toDF(*header).withColumn(
            "row_pos", F.col("row_pos").cast("bigint")
        )
    else:
        order_cols = ["_file", "_line"]
        lines_df = raw_df.select(
            "*", "_metadata.file_path", F.monotonically_increasing_id()
        ).toDF(*header, *order_cols)
        sheet_df = number_rows(checkpointed(lines_df), order_cols, "row_pos").drop(
            *order_cols
        )
    return sheet_df.select("row_pos", sheet_df.colRegex("`(?s)(?!row_pos$).*`")).fillna(
        ""
    )
