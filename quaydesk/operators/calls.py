"""Transformations on the mail service's log of send and mark-read calls. The log may contain duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaydesk.functions.times import MICROS_PER_SECOND, periods_since_epoch
from quaydesk.operators.keyed import salted_join

# The only status codes that indicate success for send and mark-read calls, respectively.
SEND_ACCEPTED = 202
FLAG_ACCEPTED = 200

IS_ACCEPTED_SEND = f"(call_kind = 'send' AND status_code <=> {SEND_ACCEPTED})"
IS_ACCEPTED_FLAG = f"(call_kind = 'mark_read' AND status_code <=> {FLAG_ACCEPTED})"

# Maximum expected delay between a send and its read flag.
FLAG_DEADLINE_MICROS = 5 * 60 * MICROS_PER_SECOND


def summarize_calls_per_message(calls: DataFrame) -> DataFrame:
    """Return each message's counts of accepted sends, accepted flags and failed calls, plus its last call time."""
    return (
        calls.distinct()
        .groupBy("email_id")
        .agg(
            F.expr(f"count_if{IS_ACCEPTED_SEND} AS accepted_sends"),
            F.expr(f"count_if{IS_ACCEPTED_FLAG} AS accepted_flags"),
            F.expr(
                f"count_if(NOT {IS_ACCEPTED_SEND} AND NOT {IS_ACCEPTED_FLAG}) AS failed_calls"
            ),
            F.expr("max(called_at) AS last_called_at"),
        )
    )


def send_audit(calls: DataFrame) -> DataFrame:
    """Return messages that were not sent exactly once and flagged as read, with the reason in ``problem``."""
    problem_expr = """
        CASE WHEN accepted_sends > 1 THEN 'sent_twice'
             WHEN accepted_sends = 1 THEN if(accepted_flags = 0, 'not_flagged', NULL)
             WHEN accepted_flags > 0 THEN 'flagged_unsent'
             ELSE 'never_sent' END AS problem
    """
    return (
        summarize_calls_per_message(calls)
        .selectExpr("email_id", problem_expr, "* EXCEPT (email_id)")
        .filter("problem IS NOT NULL")
    )


def read_receipts(calls: DataFrame) -> DataFrame:
    """Return one receipt per message with an accepted read flag, using the earliest flag's timestamp."""
    return (
        calls.filter(IS_ACCEPTED_FLAG)
        .groupBy("email_id")
        .agg(F.min("called_at").alias("flagged_at"))
    )


def summarize_send_attempts(calls: DataFrame) -> DataFrame:
    """Aggregate send calls per message: attempt count, latest status code and time of the first accepted send."""
    return (
        calls.filter("call_kind = 'send'")
        .distinct()
        .groupBy("email_id")
        .agg(
            F.expr("count(*) AS sends"),
            F.expr(
                "max(struct(called_at, call_id, status_code)).status_code AS last_status_code"
            ),
            F.expr(f"min(called_at) FILTER (WHERE {IS_ACCEPTED_SEND}) AS accepted_at"),
        )
    )


def determine_next_steps(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the next step for each queued message: ``done``, ``flag_only`` or ``send_and_flag``."""
    return queue.join(
        summarize_calls_per_message(calls), "email_id", "left"
    ).selectExpr(
        "email_id",
        "coalesce(accepted_sends, 0) AS accepted_sends",
        """CASE WHEN accepted_flags > 0 THEN 'done'
                WHEN accepted_sends > 0 THEN 'flag_only'
                ELSE 'send_and_flag' END AS next_step""",
    )


def find_unconfirmed_sends(sends: DataFrame, flags: DataFrame) -> DataFrame:
    """Return distinct sends that are not followed by a read flag for the same message within the deadline.

    Timestamps are bucketed with the deadline as the bucket width. Only the last flag in a send's own bucket and
    the first in the next bucket matter, which avoids joining each send to every flag of its message.
    """
    time_bucket = periods_since_epoch("called_at", FLAG_DEADLINE_MICROS)
    boundary_flags = (
        flags.withColumns({"slot": time_bucket, "at": F.unix_micros("called_at")})
        .selectExpr(
            "email_id",
            "stack(2, slot, at, NULL, slot - 1, NULL, at) AS (slot, here, next)",
        )
        .groupBy("email_id", "slot")
        .agg(F.max("here").alias("last_here"), F.min("next").alias("first_next"))
    )
    is_confirmed = f"last_here >= unix_micros(called_at) OR first_next <= unix_micros(called_at) + {FLAG_DEADLINE_MICROS}"
    bucketed_sends = sends.withColumn("slot", time_bucket)
    return (
        salted_join(
            bucketed_sends.distinct(),
            boundary_flags,
            ["email_id", "slot"],
            ["call_id"],
            profile=bucketed_sends,
        )
        .filter(f"({is_confirmed}) IS NOT TRUE")
        .select(*sends.columns)
    )
