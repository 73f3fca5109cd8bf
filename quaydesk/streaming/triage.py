"""Streaming triage."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quaydesk.operators.reading import Reader
from quaydesk.operators.settings import Settings, SettingsLog
from quaydesk.operators.sheet import LiveSheet, Sheet
from quaydesk.plans.triage import run_triage
from quaydesk.sources.warehouse import Warehouse
from quaydesk.streaming.runner import start_foreach_batch


def start_triage(
    warehouse: Warehouse,
    inbox: DataFrame,
    load_sheet: Callable[[], Sheet | LiveSheet],
    load_settings: Callable[[], Settings | SettingsLog] = Settings,
    reader: Reader = Reader(),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Run triage on each micro-batch of an inbox stream.

    The sheet and the settings are reloaded for every batch. Read receipts prevent a message from being
    reprocessed when it is refetched or its batch is retried.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        run_triage(warehouse, batch_df, load_sheet(), load_settings(), reader)

    return start_foreach_batch(
        inbox, process_batch, warehouse.progress_dir("triage"), trigger_interval
    )
