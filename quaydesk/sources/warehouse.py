"""Warehouse tables for one support desk, stored under a single root directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaydesk import schemas
from quaydesk.operators.calls import FLAG_DEADLINE_MICROS
from quaydesk.operators.keyed import KeyFilter, keep_all
from quaydesk.operators.selection import MONTH_COLUMN, filter_folder
from quaydesk.session import new_shared_path
from quaydesk.sources.files import VersionedStore, Folder
from quaydesk.sources.tables import BATCH, AppendTable, Table, UpsertTable

MAIL_BYTES_PER_BUCKET = 2**27


class MessageTable(AppendTable):
    """Messages stored as one batch per load, partitioned by received month and sorted by date within each file.

    Each load includes messages that are weeks old, so daily partitioning would create dozens of small files. Instead,
    partition pruning skips months and Parquet statistics skip days. Duplicates are detected using a bucketed index
    table that holds only the IDs.
    """

    partition_by = (MONTH_COLUMN,)
    sort_by = ("received_date",)

    def __init__(self, spark: SparkSession, path: str, ids: AppendTable):
        super().__init__(
            spark, path, f"{schemas.MESSAGES}, {MONTH_COLUMN} date", ["email_id"]
        )
        self.ids = ids

    def append(self, df: DataFrame, **marks: int) -> None:
        super().append(
            df.withColumn(MONTH_COLUMN, F.trunc("received_date", "month")), **marks
        )

    def index_ids(self) -> None:
        """Update the ID index with any loads that have not been indexed yet."""
        if (last_indexed_batch := self.ids.mark("load")) < (
            last_loaded_batch := self.last_batch()
        ):
            self.ids.append(
                self.read_batches(after=last_indexed_batch), load=last_loaded_batch
            )

    def unseen(self, df: DataFrame, keys: DataFrame | None = None) -> DataFrame:
        self.index_ids()
        return self.ids.unseen(df, keys)


class ResponseTable(UpsertTable):
    """Response times, stored with each thread's first two message timestamps so refreshes need not rescan history."""

    def read(self, keep: KeyFilter = keep_all) -> DataFrame:
        return self.read_changes(0, keep).drop("change_kind")

    def read_changes(self, after: int, keep: KeyFilter = keep_all) -> DataFrame:
        """Read all response times. ``change_kind`` is ``unchanged`` unless refreshed in a batch later than ``after``."""
        responses_df = self.read_batches(keep=keep).filter(
            "response_time_seconds IS NOT NULL"
        )
        change_kind = F.expr(
            f"if({BATCH} > {after:d}, change_kind, 'unchanged') AS change_kind"
        )
        return responses_df.select(
            "thread_id", "from_email", "folder", "response_time_seconds", change_kind
        )


class AlertTable(UpsertTable):
    """Sends observed without a read flag. Reads return those still unconfirmed and overdue as of the ``now`` mark."""

    def read(self, keep: KeyFilter = keep_all) -> DataFrame:
        is_overdue = F.unix_micros("called_at") + FLAG_DEADLINE_MICROS < self.mark(
            "now", None
        )
        return (
            super()
            .read(keep)
            .filter(is_overdue & ~F.col("is_confirmed"))
            .drop("is_confirmed")
        )


class Warehouse:
    """Registry of the tables shared by the jobs.

    Tables that grow with message volume and are looked up by key are bucketed. ``buckets`` defaults to the parallelism
    of the session that first writes them. Tables with message bodies are unbucketed to avoid shuffling the bodies.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root = root.rstrip("/")
        buckets = buckets or spark.sparkContext.defaultParallelism

        def unbucketed[T: Table](
            table_cls: type[T], name: str, schema: str, *key_cols: str
        ) -> T:
            return table_cls(spark, f"{root}/{name}", schema, key_cols)

        def bucketed[T: Table](
            table_cls: type[T], name: str, schema: str, *key_cols: str
        ) -> T:
            return table_cls(spark, f"{root}/{name}", schema, key_cols, buckets)

        message_ids = bucketed(AppendTable, "email_ids", "email_id string", "email_id")
        self.messages = MessageTable(spark, f"{root}/email_group", message_ids)
        self.responses = bucketed(
            ResponseTable, "email_response", schemas.THREADS, "thread_id"
        )
        self.rejects = bucketed(
            AppendTable, "rejects", schemas.REJECTS, "page_id", "item_pos"
        )
        self.listings = bucketed(
            UpsertTable, "listings", schemas.LISTINGS, "run_date", "folder_id"
        )
        self.ingest_runs = bucketed(
            UpsertTable, "ingest_runs", schemas.INGEST_RUNS, "user_email", "run_date"
        )
        self.damaged_lines = bucketed(
            AppendTable, "damaged_lines", schemas.DAMAGED_LINES, "line_key"
        )
        self.mailbox_errors = unbucketed(
            UpsertTable,
            "mailbox_errors",
            schemas.MAILBOX_ERRORS,
            "run_date",
            "user_email",
            "folder_pos",
        )
        self.daily_report = unbucketed(
            UpsertTable, "daily_report", schemas.DAILY_REPORT, "date", "folder"
        )

        self.decisions = unbucketed(
            AppendTable, "decisions", schemas.DECISIONS, "email_id"
        )
        self.outbox = unbucketed(AppendTable, "outbox", schemas.OUTBOX, "email_id")
        self.read_receipts = bucketed(
            AppendTable, "read_receipts", schemas.READ_RECEIPTS, "email_id"
        )
        self.read_states = unbucketed(
            UpsertTable, "read_states", schemas.READ_STATES, "email_id"
        )
        self.quarantined_mail = bucketed(
            AppendTable,
            "quarantined_mail",
            schemas.QUARANTINED_MAIL,
            "user_email",
            "email_id",
        )
        self.run_counts = unbucketed(
            AppendTable, "run_counts", schemas.RUN_COUNTS, "run_no", "domain", "outcome"
        )
        self.prompt_answers = bucketed(
            AppendTable, "prompt_answers", schemas.PROMPT_ANSWERS, "prompt_key"
        )
        self.prompt_failures = unbucketed(
            UpsertTable, "prompt_failures", schemas.PROMPT_FAILURES, "prompt_key"
        )

        self.triage_counts = unbucketed(
            UpsertTable, "triage_counts", schemas.TRIAGE_COUNTS, "domain", "outcome"
        )
        self.inbox_volume = bucketed(
            UpsertTable,
            "inbox_volume",
            schemas.INBOX_VOLUME,
            "user_email",
            "hour_start",
        )
        self.accepted_flags = unbucketed(
            AppendTable, "accepted_flags", schemas.ACCEPTED_FLAGS, "email_id"
        )
        self.send_alerts = bucketed(
            AlertTable, "send_alerts", schemas.WATCHED_SENDS, "call_id"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        """An empty warehouse below ``spark.checkpoint.dir``, with as many buckets as a data folder's mail needs."""
        input_dir = Folder(spark, data_dir)
        mail_bytes = sum(
            input_dir.size(f"{name}.parquet")
            for name in ("email_group", "message_pages", "inbox_messages")
        )
        return cls(
            spark,
            new_shared_path(spark, "warehouse"),
            1 + mail_bytes // MAIL_BYTES_PER_BUCKET,
        )

    def ensure_tables(self) -> None:
        """Create the message and response tables if they are missing."""
        self.messages.create()
        self.responses.create()

    def scan_emails(self, folder: str | None = None) -> DataFrame:
        """Read the stored messages in ``folder``, or in all mail folders if it is None or empty."""
        return filter_folder(self.messages.read(), folder).select(
            *schemas.MESSAGE_COLUMNS
        )

    def scan_responses(self) -> DataFrame:
        """Read the stored response time for each thread."""
        return self.responses.read()

    def broken_listings(self) -> DataFrame:
        """Return the listings that were incomplete when last loaded, with the first ``missing_page_no``."""
        return (
            self.listings.read()
            .filter("missing_page_no IS NOT NULL")
            .drop("last_page_no")
        )

    def editions(self, name: str) -> VersionedStore:
        """Return the versioned store for a report or model."""
        return VersionedStore(self.spark, f"{self.root}/{name}")

    def progress_dir(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream's progress and state."""
        return f"{self.root}/progress/{stream_name}"
