"""Triage settings: the forwarding address and the domains that are answered automatically.

``Settings`` and ``SettingsLog`` both add the columns ``update_id``, ``forward_to`` and ``allowed_domains`` to messages.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaydesk.functions.rules import DEFAULT_ALLOWED_DOMAINS
from quaydesk.operators.intervals import FOREVER, min_over_covering_intervals
from quaydesk.operators.keyed import first_per_key, salted_join
from quaydesk.session import checkpointed

DEFAULT_FORWARD_TO = "agent@desk.example"

# For logs with at most this many updates, the timestamps are inlined as an array literal to avoid shuffling messages.
MAX_INLINE_UPDATES = 1_000


@dataclass(frozen=True)
class Settings:
    """Static settings for a whole run. If ``allowed_domains`` is empty, every message is forwarded."""

    forward_to: str = DEFAULT_FORWARD_TO
    allowed_domains: Sequence[str] = DEFAULT_ALLOWED_DOMAINS

    def columns(self) -> dict[str, Column]:
        """Return the settings as literal columns."""
        return {
            "update_id": F.lit(None).cast("bigint"),
            "forward_to": F.lit(self.forward_to),
            "allowed_domains": F.lit(list(self.allowed_domains)).cast("array<string>"),
        }

    def attach(self, messages: DataFrame) -> DataFrame:
        """Add the settings columns to every message."""
        return messages.withColumns(self.columns())


@dataclass(frozen=True)
class SettingsLog:
    """A change log of settings. A key omitted from an update resets to its default instead of carrying forward."""

    updates: DataFrame
    defaults: Settings = Settings()

    def latest(self) -> Settings:
        """Return the settings in effect after the latest update."""
        last_update = self.updates.orderBy(
            F.desc("updated_at"), F.desc("update_id")
        ).first()
        overrides = {
            name: last_update[name]
            for name in ("forward_to", "allowed_domains")
            if last_update and last_update[name] is not None
        }
        return replace(self.defaults, **overrides)

    def attach(self, messages: DataFrame) -> DataFrame:
        """As-of join each message to the latest update at or before its ``fetched_at``."""
        deduplicated_updates = first_per_key(
            self.updates, ["updated_at"], [F.desc("update_id")]
        ).selectExpr(
            "unix_micros(updated_at) AS _since",
            "update_id",
            "forward_to",
            "allowed_domains",
        )
        update_times = [
            row[0]
            for row in self.updates.selectExpr("unix_micros(updated_at)").take(
                MAX_INLINE_UPDATES + 1
            )
        ]
        if len(update_times) <= MAX_INLINE_UPDATES:
            joined = _join_small_settings_log(
                messages, deduplicated_updates, update_times
            )
        else:
            joined = _join_large_settings_log(messages, deduplicated_updates)
        columns_with_defaults = {
            name: F.coalesce(name, default)
            for name, default in self.defaults.columns().items()
        }
        return joined.withColumns(columns_with_defaults).drop("_since")


def _join_small_settings_log(
    messages: DataFrame, updates: DataFrame, update_times: list[int]
) -> DataFrame:
    """As-of join by searching the inlined ``update_times``, whose length also bounds the broadcast size."""
    prior_times_sql = f"filter(from_json('{json.dumps(update_times)}', 'array<bigint>'), t -> t <= unix_micros(fetched_at))"
    return messages.withColumn("_since", F.array_max(F.expr(prior_times_sql))).join(
        F.broadcast(updates), "_since", "left"
    )


def _join_large_settings_log(messages: DataFrame, updates: DataFrame) -> DataFrame:
    """As-of join by treating updates as open-ended intervals and selecting the latest that covers each message."""
    points = messages.selectExpr(
        "0 AS key", "unix_micros(fetched_at) AS at", "email_id AS point"
    )
    intervals = updates.selectExpr(
        "0 AS key", "_since AS since", f"{FOREVER} AS until", "-_since AS value"
    )
    matches = checkpointed(
        min_over_covering_intervals(points, intervals).selectExpr(
            "point AS email_id", "-value AS _since"
        )
    )
    return salted_join(
        messages.join(matches, "email_id", "left"),
        updates,
        ["_since"],
        ["email_id"],
        profile=matches,
    )
