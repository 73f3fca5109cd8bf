"""Builders for small test inputs. All names, addresses and messages in the tests are synthetic."""

import json
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quaydesk import schemas
from quaydesk.operators.inbox import project_inbox
from quaydesk.sources.inputs import INPUT_SCHEMAS

RUN_DATE = date(2024, 4, 2)


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_df(spark: SparkSession, ddl: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(_create_arrow_table(ddl, rows))


def write_tables(folder: Path, tables: dict[str, list]) -> str:
    """Write each input table as three Parquet files under ``folder``. Omitted tables are written empty."""
    for name, ddl in INPUT_SCHEMAS.items():
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                _create_arrow_table(ddl, tables.get(name, [])[part::3]),
                folder / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(folder)


def read_table(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_stored_email(
    email_id: str,
    thread_id: str | None,
    timestamp: str,
    sender: str | None = "a@x.example",
    folder="Inbox",
    **overrides,
) -> dict:
    """Build a message table row whose load date defaults to its received date."""
    received_at = parse_utc(timestamp)
    return {
        "email_id": email_id,
        "thread_id": thread_id,
        "from_email": sender,
        "received_date": received_at.date(),
        "received_time": received_at.strftime("%H:%M:%S"),
        "full_received_datetime": received_at,
        "folder": folder,
        "loaded_on": received_at.date(),
    } | overrides


def item(
    email_id: str | None, timestamp: str | None = "2024-04-01T10:00:00Z", **overrides
) -> dict:
    """Build a message payload in the mail service's format."""
    return {"id": email_id, "receivedDateTime": timestamp} | overrides


def page(
    page_id: int,
    content: list | str | None,
    folder_id="inbox",
    run_date=RUN_DATE,
    page_no=0,
    linked=False,
) -> dict:
    """Build an exported page from a list of items or from raw text."""
    if isinstance(content, list):
        content = json.dumps(
            {"value": content} | ({"@odata.nextLink": "next"} if linked else {})
        )
    return {
        "page_id": page_id,
        "run_date": run_date,
        "user_email": "desk@x.example",
        "folder_id": folder_id,
        "page_no": page_no,
        "page_json": content,
    }


def fetch(
    fetch_id: int,
    email_id: str,
    content: str | None,
    address: str | None = "c@x.example",
    **overrides,
) -> dict:
    """Build a fetch record for an unread message."""
    return {
        "fetch_id": fetch_id,
        "email_id": email_id,
        "user_email": "desk@x.example",
        "sender": {"address": address},
        "subject": "Hello",
        "body": {"content": content},
        "is_read": False,
        "received_at": parse_utc("2024-03-20 09:30"),
        "fetched_at": parse_utc("2024-03-20 10:00"),
    } | overrides


def create_inbox_df(spark: SparkSession, fetches: list[dict]) -> DataFrame:
    """Create a DataFrame with the inbox schema from fetch records."""
    return project_inbox(create_df(spark, schemas.FETCHED_MAIL, fetches))


def _create_arrow_table(ddl: str, rows: list) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)
