"""The command line: one subcommand per job, for a scheduler or an operator to call."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaydesk import schemas
from quaydesk.functions.rules import DEFAULT_ALLOWED_DOMAINS, DOMAINS
from quaydesk.models.chat import BulkCaller, ChatEndpoint
from quaydesk.models.examples import label_examples
from quaydesk.models.hosted import HostedModel
from quaydesk.operators.folders import resolve_folders
from quaydesk.operators.inbox import deduplicate_fetches, project_inbox
from quaydesk.operators.reading import Reader
from quaydesk.operators.selection import Selection
from quaydesk.operators.settings import DEFAULT_FORWARD_TO, Settings, SettingsLog
from quaydesk.operators.sheet import LiveSheet, Sheet
from quaydesk.plans import dashboard, ingest, learning, metrics, triage
from quaydesk.plans.relational import sync_relational_store
from quaydesk.plans.sheet import merge_sheet_edits, load_stored_sheet
from quaydesk.queries.catalog import get_default_queries
from quaydesk.session import build_session, checkpointed, stored
from quaydesk.sources.csv_files import read_entities
from quaydesk.sources.inputs import read_input
from quaydesk.sources.page_files import (
    EXPORT_LINE_SCHEMA,
    read_export_lines,
    with_file_names,
)
from quaydesk.sources.relational import Database
from quaydesk.sources.warehouse import Warehouse
from quaydesk.streaming.alerts import start_send_alerts
from quaydesk.streaming.counts import start_inbox_volume, start_triage_counts
from quaydesk.streaming.ingest import start_ingest, start_response_times
from quaydesk.streaming.runner import read_file_stream
from quaydesk.streaming.triage import start_triage

# Each stream, with the schema of the files that arrive for it.
STREAM_SCHEMAS = {
    "ingest": schemas.PAGES,
    "response-times": schemas.MESSAGES,
    "triage": schemas.FETCHED_MAIL,
    "triage-counts": schemas.FETCHED_MAIL,
    "inbox-volume": schemas.FETCHED_MAIL,
    "send-alerts": schemas.MAIL_CALLS,
}


@dataclass(frozen=True)
class Call:
    """One call of a subcommand, with the inputs that its options choose."""

    options: argparse.Namespace
    warehouse: Warehouse

    def data_dir(self) -> str:
        """The folder of the input tables."""
        if self.options.data is None:
            raise SystemExit("This command reads input tables, so it needs --data.")
        return self.options.data

    def table(self, name: str) -> DataFrame:
        """One of the input tables."""
        return read_input(self.warehouse.spark, self.data_dir(), name)

    def pages(self) -> DataFrame:
        """The exported pages, from the input table or from JSON files, whose damaged lines are set aside."""
        if not (folder := self.options.page_files):
            return self.table("message_pages")
        return ingest.quarantine_damaged_lines(
            self.warehouse, read_export_lines(self.warehouse.spark, folder)
        )

    def resolved(self) -> DataFrame:
        """The mailboxes' checked folder lists."""
        return stored(
            resolve_folders(self.table("mailboxes"), self.table("mail_folders")),
            "folders",
        )

    def inbox(self) -> DataFrame:
        """The fetched mail."""
        return project_inbox(self.table("inbox_messages"))

    def routing_settings(self) -> Settings | SettingsLog:
        """The settings under which mail is routed. With a log, those given as options are its defaults."""
        given = Settings(self.options.forward_to, self.options.allow)
        return (
            SettingsLog(self.table("triage_settings"), given)
            if self.options.settings_log
            else given
        )

    def settings(self) -> Settings:
        """The settings in force now."""
        settings = self.routing_settings()
        return settings.latest() if isinstance(settings, SettingsLog) else settings

    def sheet(self) -> Sheet:
        """A CSV export if one is named, else the merged sheet if there is one, else the input table."""
        if self.options.sheet_csv:
            return Sheet(read_entities(self.warehouse.spark, self.options.sheet_csv))
        return load_stored_sheet(self.warehouse) or Sheet(self.table("entities"))

    def routing_sheet(self) -> Sheet | LiveSheet:
        """The sheet in which shipments are looked up."""
        if self.options.sheet_history:
            return LiveSheet.from_edits(
                self.table("entities"), self.table("sheet_edits")
            )
        return self.sheet()

    def reader(self) -> Reader:
        """What classifies the mail, extracts its IDs and writes the replies."""
        options = self.options
        if options.reader == "answers":
            return Reader.from_answers(self.table("model_answers"))
        if options.reader == "learned":
            return learning.load_trained_reader(self.warehouse)
        if options.reader == "hosted":
            if not (options.model_url and options.model_name):
                raise SystemExit("--reader hosted needs --model-url and --model-name.")
            endpoint = ChatEndpoint(
                options.model_url, options.model_name, options.model_key_variable
            )
            caller = BulkCaller(endpoint, options.model_calls_per_task)
            return HostedModel(
                self.warehouse, options.model_name, caller, options.model_tasks
            ).reader()
        return Reader()


def _ingest(call: Call) -> None:
    """Load the pages of each run date, earliest first, and refresh the response times after each."""
    warehouse = call.warehouse
    pages = call.pages()
    resolved = call.resolved()
    run_dates = sorted(set(call.options.run_dates))
    if call.options.complete_only:
        for run_date in run_dates:
            ingest.run_complete_ingest(
                warehouse, pages, call.table("mailboxes"), resolved, run_date
            )
    else:
        ingest.backfill(warehouse, pages, resolved, run_dates)


def _serve_requests(call: Call) -> None:
    """Serve the on-demand ingest requests and publish what each did."""
    report = ingest.serve_requests(
        call.warehouse,
        call.table("ingest_requests"),
        call.pages(),
        call.table("mailboxes"),
        call.table("mail_folders"),
    )
    with call.warehouse.editions("request_report").publishing() as folder:
        report.write.parquet(folder)


def _import_messages(call: Call) -> None:
    """Add the unseen rows of an existing message table and refresh the response times."""
    call.warehouse.messages.insert_new(call.table("email_group"))
    metrics.refresh_stored_metrics(call.warehouse)


def _refresh_metrics(call: Call) -> None:
    """Bring the response times up to the last load."""
    metrics.refresh_stored_metrics(call.warehouse)


def _dashboard(call: Call) -> None:
    """Publish every dashboard report."""
    warehouse, options = call.warehouse, call.options
    selection = Selection(options.start, options.end, options.folders)
    editions = warehouse.editions("dashboard")
    dashboard.refresh_dashboard(
        editions, warehouse.messages.read(), selection, stored=warehouse.responses.read
    )


def _morning_report(call: Call) -> None:
    """Load all pending pages, then publish the last 14 days per folder."""
    dashboard.run_morning_report(call.warehouse, call.pages(), call.resolved())


def _daily_report(call: Call) -> None:
    """Bring the stored report of all days up to the last load."""
    dashboard.update_stored_daily_report(call.warehouse)


def _merge_sheet(call: Call) -> None:
    """Merge the sheet edits into the stored sheet."""
    merge_sheet_edits(call.warehouse, call.table("entities"), call.table("sheet_edits"))


def _triage(call: Call) -> None:
    """Answer or forward unread mail and publish the statistics."""
    routing = call.routing_sheet(), call.routing_settings(), call.reader()
    triage.run_triage(
        call.warehouse,
        call.inbox(),
        *routing,
        call.options.max_messages,
        call.options.await_sends,
    )
    triage.publish_snapshot(call.warehouse, call.settings())


def _settle_outbox(call: Call) -> None:
    """Flag the mail whose send was accepted, and publish the sends that are still pending."""
    triage.settle_outbox(call.warehouse, call.table("mail_calls"))


def _resume_triage(call: Call) -> None:
    """Finish interrupted triage from the mail service's call log."""
    calls = call.table("mail_calls")
    triage.record_read_flags(call.warehouse, call.inbox(), calls)
    routing = call.routing_sheet(), call.routing_settings(), call.reader()
    triage.resume_from_call_log(call.warehouse, call.inbox(), calls, *routing)
    triage.publish_snapshot(call.warehouse, call.settings())


def _train(call: Call) -> None:
    """Learn the classifier and the extractor from stored model answers."""
    test_from = datetime.combine(call.options.test_from, time(), UTC)
    examples = label_examples(
        deduplicate_fetches(call.inbox()), call.table("model_answers"), test_from
    )
    learning.train_all_models(call.warehouse, checkpointed(examples))


def _sync_database(call: Call) -> None:
    """Copy new messages and response times to a relational database."""
    database = Database(
        call.warehouse.spark, call.options.url, connections=call.options.connections
    )
    emails = call.warehouse.scan_emails().filter(
        F.col("loaded_on") >= call.options.loaded_since
    )
    sync_relational_store(database, emails)


def _stream(call: Call) -> None:
    """Run one of the streams on the files that arrive in a folder."""
    warehouse = call.warehouse
    options = call.options
    every = call.options.every
    is_export = (options.name, options.format) == ("ingest", "json")
    schema = EXPORT_LINE_SCHEMA if is_export else STREAM_SCHEMAS[options.name]
    rows = read_file_stream(
        warehouse.spark, options.arrivals, schema, options.format, options.batch_bytes
    )
    match options.name:
        case "ingest":
            query = start_ingest(
                warehouse,
                with_file_names(rows) if is_export else rows,
                call.resolved,
                every,
            )
        case "response-times":
            query = start_response_times(warehouse, rows, every)
        case "triage":
            routing = call.routing_sheet, call.routing_settings, call.reader()
            query = start_triage(warehouse, project_inbox(rows), *routing, every)
        case "triage-counts":
            query = start_triage_counts(
                warehouse, project_inbox(rows), call.sheet, call.settings(), every
            )
        case "inbox-volume":
            query = start_inbox_volume(warehouse, project_inbox(rows), every)
        case _:
            query = start_send_alerts(warehouse, rows, every)
    query.awaitTermination()


def _query(call: Call) -> None:
    """Run a ready-made query on the input tables and publish its result as Parquet."""
    name = call.options.name
    result = get_default_queries()[name](call.warehouse.spark, call.data_dir())
    with call.warehouse.editions(f"queries/{name}").publishing() as folder:
        result.write.parquet(folder)


def _build_triage_parser() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    add = options.add_argument
    add(
        "--forward-to",
        default=DEFAULT_FORWARD_TO,
        help="address of the person who gets unanswered mail",
    )
    add(
        "--allow",
        nargs="*",
        choices=DOMAINS,
        default=DEFAULT_ALLOWED_DOMAINS,
        help="domains to answer automatically",
    )
    add(
        "--settings-log",
        action="store_true",
        help="use the settings in force when each message was fetched",
    )
    add("--sheet-csv", help="folder of CSV exports to use as the sheet")
    add(
        "--sheet-history",
        action="store_true",
        help="use the sheet as it stood when each message was fetched",
    )
    add("--reader", choices=("rules", "answers", "learned", "hosted"), default="rules")
    add("--model-url", help="chat-completions endpoint of the hosted model")
    add("--model-name")
    add(
        "--model-key-variable",
        help="environment variable on the executors that holds the model's key",
    )
    add(
        "--model-tasks",
        type=int,
        help="tasks that call the model at once; by default one per core",
    )
    add(
        "--model-calls-per-task",
        type=int,
        default=BulkCaller.calls_per_task,
        help="calls that each has under way",
    )
    return options


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands."""
    parser = argparse.ArgumentParser(prog="quaydesk", description=__doc__)
    parser.add_argument(
        "--warehouse",
        required=True,
        help="root folder of the stored tables and reports",
    )
    parser.add_argument("--data", help="folder of the input tables")
    parser.add_argument(
        "--buckets",
        type=int,
        help="buckets of newly made keyed tables; by default one per core",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        job: Callable[[Call], None], *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = job.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=shared
        )
        subparser.set_defaults(job=job)
        return subparser

    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    pages = argparse.ArgumentParser(add_help=False)
    pages.add_argument(
        "--page-files",
        help="folder of JSON exports to read in place of the pages table",
    )

    daily = command(_ingest, pages)
    daily.add_argument("run_dates", nargs="+", **day)
    daily.add_argument(
        "--complete-only",
        action="store_true",
        help="store nothing of a mailbox that lacks a page",
    )
    command(_serve_requests, pages)
    command(_import_messages)
    command(_refresh_metrics)
    reports = command(_dashboard)
    reports.add_argument("--start", **day)
    reports.add_argument("--end", **day)
    reports.add_argument("--folders", nargs="*")
    command(_morning_report, pages)
    command(_daily_report)
    command(_merge_sheet)
    run = command(_triage, _build_triage_parser())
    run.add_argument("--max-messages", type=int, help="cap per mailbox")
    run.add_argument(
        "--await-sends",
        action="store_true",
        help="leave the read receipts to settle-outbox",
    )
    command(_settle_outbox)
    command(_resume_triage, _build_triage_parser())
    command(_train).add_argument(
        "--test-from", required=True, help="first day of the held-out mail", **day
    )
    database = command(_sync_database)
    database.add_argument("url", help="JDBC URL")
    database.add_argument("--connections", type=int, default=8)
    database.add_argument("--loaded-since", default=date(1970, 1, 1), **day)
    stream = command(_stream, _build_triage_parser())
    stream.add_argument("name", choices=STREAM_SCHEMAS)
    stream.add_argument("arrivals", help="folder in which complete files arrive")
    stream.add_argument("--format", choices=("parquet", "json"), default="parquet")
    stream.add_argument(
        "--every", help='keep running with this interval, such as "1 minute"'
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        help="work off a backlog in batches of about this size",
    )
    query = command(_query)
    queries = get_default_queries()
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {run.__doc__.splitlines()[0]}" for name, run in queries.items()
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one subcommand."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig()
    logging.getLogger("quaydesk").setLevel(logging.INFO)
    options.job(
        Call(options, Warehouse(build_session(), options.warehouse, options.buckets))
    )
