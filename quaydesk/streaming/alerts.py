"""Alerts for sends with no subsequent mark-read call, since those messages would be answered again."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quaydesk.operators.calls import (
    IS_ACCEPTED_FLAG,
    IS_ACCEPTED_SEND,
    find_unconfirmed_sends,
)
from quaydesk.operators.keyed import build_key_filter
from quaydesk.session import checkpointed
from quaydesk.sources.warehouse import Warehouse
from quaydesk.streaming.runner import start_foreach_batch


def start_send_alerts(
    warehouse: Warehouse, calls: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Update ``warehouse.send_alerts`` from a stream of mail service calls, which may arrive out of order.

    A send is overdue once the latest event time passes its deadline, and a late-arriving read flag resolves the
    alert. The state consists of the accepted flags, the unconfirmed sends, and the latest event time. Each batch
    upserts only the sends whose state changed, so retries are idempotent.
    """
    flags = warehouse.accepted_flags
    alerts = warehouse.send_alerts

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        new_sends = batch_df.filter(IS_ACCEPTED_SEND).select(
            "call_id", "email_id", "called_at"
        )
        new_flags = batch_df.filter(IS_ACCEPTED_FLAG).select("email_id", "called_at")
        earliest, latest = batch_df.selectExpr(
            "unix_micros(min(called_at))", "unix_micros(max(called_at))"
        ).first()
        if latest is None:
            return

        # Pending sends were already checked against all stored flags, so only a new flag can confirm one.
        candidate_alerts = alerts.read_batches(
            keep=build_key_filter(new_flags, ["email_id"])
        )
        pending = candidate_alerts.filter("NOT is_confirmed").select(*new_sends.columns)
        stored_flags = flags.read_around(new_sends).filter(
            F.col("called_at") >= F.timestamp_micros(F.lit(earliest))
        )
        unconfirmed = checkpointed(
            find_unconfirmed_sends(
                pending.union(new_sends), stored_flags.unionByName(new_flags)
            )
        )
        raised = unconfirmed.join(pending, "call_id", "left_anti").withColumn(
            "is_confirmed", F.lit(False)
        )
        resolved = pending.join(unconfirmed, "call_id", "left_anti").withColumn(
            "is_confirmed", F.lit(True)
        )
        alerts.upsert(
            raised.unionByName(resolved), now=max(latest, alerts.mark("now", latest))
        )
        flags.append(new_flags)

    return start_foreach_batch(
        calls, process_batch, warehouse.progress_dir("send_alerts"), trigger_interval
    )
