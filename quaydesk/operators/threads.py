"""Threads and their response times.

A thread consists of the messages that share a non-null ``thread_id``, ordered by time and then ID. Its *response*
is its second message, regardless of sender, so a customer's own follow-up counts as a response.
``first_reply_from_other_sender`` is the stricter metric.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaydesk.functions.text import normalize_address
from quaydesk.functions.times import elapsed_seconds
from quaydesk.operators.keyed import first_per_key, salted_join, top_n_per_key
from quaydesk.operators.ordering import number_in_groups

RECEIVED_AT_COLUMN = "full_received_datetime"
THREAD_ORDER_COLUMNS = (RECEIVED_AT_COLUMN, "email_id")


def filter_threaded_emails(emails: DataFrame) -> DataFrame:
    """Drop messages with a null ``thread_id``, which Spark would otherwise group into a single thread."""
    return emails.filter("thread_id IS NOT NULL")


def first_two_in_thread(emails: DataFrame) -> DataFrame:
    """Return each thread's first two messages, numbered in ``thread_pos``."""
    return top_n_per_key(
        filter_threaded_emails(emails),
        ["thread_id"],
        THREAD_ORDER_COLUMNS,
        2,
        "thread_pos",
    )


def get_first_messages(emails: DataFrame) -> DataFrame:
    """Return each thread's first message, with ``second_folder`` and ``response_time_seconds`` (null if unanswered)."""
    window_sql = "OVER (PARTITION BY thread_id ORDER BY thread_pos)"
    return (
        first_two_in_thread(emails)
        .withColumns(
            {
                "second_folder": F.expr(f"lead(folder) {window_sql}"),
                "response_time_seconds": elapsed_seconds(
                    RECEIVED_AT_COLUMN,
                    F.expr(f"lead({RECEIVED_AT_COLUMN}) {window_sql}"),
                ),
            }
        )
        .filter("thread_pos = 1")
        .drop("thread_pos")
    )


def get_first_messages_with_response(emails: DataFrame) -> DataFrame:
    """Return the first message of each thread that has a response."""
    return get_first_messages(emails).filter("response_time_seconds IS NOT NULL")


def thread_response_times(emails: DataFrame) -> DataFrame:
    """Return the seconds between each thread's first two messages, with the first message's sender and folder."""
    return get_first_messages_with_response(emails).select(
        "thread_id", "from_email", "folder", "response_time_seconds"
    )


def get_responded_thread_ids(emails: DataFrame) -> DataFrame:
    """Return the ``thread_id`` of each thread that has a response. Reads only one column and needs no sort."""
    return (
        filter_threaded_emails(emails)
        .groupBy("thread_id")
        .count()
        .filter("count >= 2")
        .drop("count")
    )


def response_seconds(emails: DataFrame) -> DataFrame:
    """Return each thread's response time in seconds. No tiebreaker is needed, so only two columns are read."""
    response_time = elapsed_seconds(
        F.min(RECEIVED_AT_COLUMN), F.max(RECEIVED_AT_COLUMN)
    )
    return (
        top_n_per_key(
            filter_threaded_emails(emails),
            ["thread_id"],
            [RECEIVED_AT_COLUMN],
            2,
            "thread_pos",
        )
        .groupBy("thread_id")
        .agg(F.count("*").alias("kept"), response_time.alias("response_time_seconds"))
        .filter("kept = 2")
        .drop("kept")
    )


def response_seconds_before_and_after(emails: DataFrame) -> DataFrame:
    """Compute each thread's response seconds ``before`` and ``after`` adding its ``is_new`` messages, in one pass."""

    def aggregate_response_time(timestamps: Column) -> Column:
        sorted_timestamps = F.sort_array(F.collect_list(timestamps))
        return elapsed_seconds(F.get(sorted_timestamps, 0), F.get(sorted_timestamps, 1))

    earliest_messages = top_n_per_key(
        filter_threaded_emails(emails),
        ["thread_id", "is_new"],
        [RECEIVED_AT_COLUMN],
        2,
        "place",
    )
    return earliest_messages.groupBy("thread_id").agg(
        aggregate_response_time(
            F.when(~F.col("is_new"), F.col(RECEIVED_AT_COLUMN))
        ).alias("before"),
        aggregate_response_time(F.col(RECEIVED_AT_COLUMN)).alias("after"),
    )


def build_thread_state(emails: DataFrame) -> DataFrame:
    """Return each thread's first message and the time of its second. Later messages never affect the response time."""
    second_at = F.expr(
        f"lead({RECEIVED_AT_COLUMN}) OVER (PARTITION BY thread_id ORDER BY {', '.join(THREAD_ORDER_COLUMNS)})"
    )
    return (
        first_two_in_thread(emails)
        .withColumn("second_at", second_at)
        .filter("thread_pos = 1")
        .selectExpr(
            "thread_id",
            "from_email",
            "folder",
            f"{RECEIVED_AT_COLUMN} AS first_at",
            "email_id AS first_id",
            "second_at",
        )
    )


def upsert_responses(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge ``incoming`` thread state with ``existing`` and return the changed rows, each with its ``change_kind``.

    A thread's first response is marked ``inserted``. Later merges update the response time but preserve the stored
    sender and folder, even if the sender is null. Replaying a message is a no-op.
    """
    first_message_sql = "struct(first_at, first_id)"
    stored_state = existing.selectExpr(
        "thread_id",
        f"struct({first_message_sql} AS first, second_at, from_email, folder, response_time_seconds) AS stored",
    )
    # If the stored and incoming first messages differ, the later one may be the thread's second message.
    candidate_second_at_sql = f"if({first_message_sql} != stored.first, greatest(first_at, stored.first.first_at), NULL)"
    keep_stored_sql = (
        f"stored.second_at IS NOT NULL OR stored.first <= {first_message_sql}"
    )
    change_kind_sql = """
        CASE WHEN response_time_seconds <=> stored.response_time_seconds THEN 'unchanged'
             ELSE nvl2(stored.second_at, 'updated', 'inserted') END
    """
    return (
        incoming.join(stored_state.hint("merge"), "thread_id", "left")
        .selectExpr(
            "thread_id",
            "stored",
            f"if({keep_stored_sql}, stored.from_email, from_email) AS from_email",
            f"if({keep_stored_sql}, stored.folder, folder) AS folder",
            f"least({first_message_sql}, stored.first) AS first",
            f"least(second_at, stored.second_at, {candidate_second_at_sql}) AS second_at",
        )
        .filter("NOT (first <=> stored.first AND second_at <=> stored.second_at)")
        .select(
            "*",
            "first.*",
            elapsed_seconds("first.first_at", "second_at").alias(
                "response_time_seconds"
            ),
        )
        .withColumn("change_kind", F.expr(change_kind_sql))
        .drop("stored", "first")
    )


def join_responses(
    emails: DataFrame, responses: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each message to its thread's response time. The thread's sender and folder get the suffix ``_resp``."""
    renamed = responses.withColumnsRenamed(
        {"from_email": "from_email_resp", "folder": "folder_resp"}
    )
    joined = salted_join(emails, renamed, ["thread_id"], ["email_id"], how)
    return joined.select(*emails.columns, *renamed.drop("thread_id").columns)


def thread_order(emails: DataFrame) -> DataFrame:
    """Sort messages by thread and number them globally and per thread, with the seconds since the previous message."""
    numbered = number_in_groups(
        emails.select("thread_id", *THREAD_ORDER_COLUMNS),
        "thread_id",
        THREAD_ORDER_COLUMNS,
        RECEIVED_AT_COLUMN,
    )
    return numbered.select(
        "email_id",
        "thread_id",
        F.col("position").alias("sort_pos"),
        F.col("group_position").alias("thread_pos"),
        elapsed_seconds("previous", RECEIVED_AT_COLUMN).alias("gap_seconds"),
    )


def first_reply_from_other_sender(emails: DataFrame) -> DataFrame:
    """Find each thread's first reply from a different, non-null sender, its delay and the intervening message count."""
    messages = filter_threaded_emails(emails).select(
        "thread_id",
        *THREAD_ORDER_COLUMNS,
        normalize_address("from_email").alias("sender"),
    )
    # After deduplicating by sender, the reply ranks second, or third if a message with a null sender precedes it.
    first_per_sender = top_n_per_key(
        first_per_key(messages, ["thread_id", "sender"], THREAD_ORDER_COLUMNS),
        ["thread_id"],
        THREAD_ORDER_COLUMNS,
        3,
        "turn",
    )
    sort_key_sql = f"struct({RECEIVED_AT_COLUMN}, email_id)"
    reply_pairs = first_per_sender.groupBy("thread_id").agg(
        F.expr(f"min({sort_key_sql}) AS opener"),
        F.expr(
            f"""if(bool_or(turn = 1 AND sender IS NOT NULL),
                   min({sort_key_sql}) FILTER (WHERE turn > 1 AND sender IS NOT NULL), NULL) AS reply"""
        ),
    )
    return (
        salted_join(messages, reply_pairs, ["thread_id"], ["email_id"], "inner")
        .filter(f"email_id = opener.email_id OR {sort_key_sql} < reply")
        .groupBy(
            "thread_id",
            F.col("opener.email_id").alias("opener_id"),
            F.col("reply.email_id").alias("reply_id"),
            elapsed_seconds(
                f"opener.{RECEIVED_AT_COLUMN}", f"reply.{RECEIVED_AT_COLUMN}"
            ).alias("reply_seconds"),
        )
        .count()
        .withColumn("messages_between", F.expr("if(reply_id IS NULL, NULL, count - 1)"))
        .drop("count")
    )


def unanswered_emails(emails: DataFrame) -> DataFrame:
    """Return messages with no thread or in single-message threads, with their wait as of the latest stored message."""
    single_message_threads = (
        get_first_messages(emails)
        .filter("response_time_seconds IS NULL")
        .select(*emails.columns)
    )
    latest_received_at = emails.agg(F.max(RECEIVED_AT_COLUMN)).scalar()
    return single_message_threads.unionByName(
        emails.filter("thread_id IS NULL")
    ).select(
        "email_id",
        "thread_id",
        "folder",
        "from_email",
        "received_date",
        F.expr("if(thread_id IS NULL, 'no_thread', 'single_message') AS cause"),
        elapsed_seconds(RECEIVED_AT_COLUMN, latest_received_at).alias(
            "waiting_seconds"
        ),
    )
