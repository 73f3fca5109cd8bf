"""Thread queries over the full stored history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaydesk.operators import lateness, sketches, thread_stats, threads
from quaydesk.plans import metrics
from quaydesk.sources.inputs import read_input
from quaydesk.sources.warehouse import Warehouse

# Default cutoff load date (inclusive) for the initial build of the metric table.
FIRST_REFRESH = date(2024, 3, 15)


def thread_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time in seconds between the first and second message of each thread.

    Returns one row per thread with at least two messages, with the sender and folder of the first message.
    """
    return threads.thread_response_times(read_input(spark, data_dir, "email_group"))


def first_two_in_thread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two messages of each thread, for debugging unexpected response times."""
    return threads.first_two_in_thread(read_input(spark, data_dir, "email_group"))


def refresh_response_metrics(
    spark: SparkSession, data_dir: str, first_refresh: date = FIRST_REFRESH
) -> DataFrame:
    """Build the metric table as of load date ``first_refresh``, refresh it from all emails, and return the changes.

    ``change_kind`` is ``inserted``, ``updated`` or ``unchanged``. Updates change only ``response_time_seconds``.
    """
    emails = read_input(spark, data_dir, "email_group")
    responses = Warehouse.scratch(spark, data_dir).responses
    metrics.refresh_response_metrics(
        responses, emails.filter(F.col("loaded_on") <= first_refresh)
    )
    initial_batch = responses.last_batch()
    metrics.refresh_response_metrics(responses, emails)
    return responses.read_changes(after=initial_batch)


def thread_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order messages by thread, with each message's position in its thread and the time since the previous one.

    ``sort_pos`` is the global row number. Messages without a thread sort last, with a null thread position and gap.
    """
    return threads.thread_order(read_input(spark, data_dir, "email_group"))


def first_reply_from_other_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each thread's time to the first reply from someone other than the original sender.

    Returns one row per thread, with nulls if there is no such reply. ``messages_between`` counts the original
    sender's follow-ups before the reply, including messages with no sender.
    """
    return threads.first_reply_from_other_sender(
        read_input(spark, data_dir, "email_group")
    )


def unanswered_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that count as unanswered in the response rate, with their waiting time.

    ``cause`` is ``no_thread`` or ``single_message``. Waiting time is measured up to the latest stored message, not
    the current time.
    """
    return threads.unanswered_emails(read_input(spark, data_dir, "email_group"))


def folder_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the thread count and average response time for each (first folder, response folder) pair.

    ``share_pct`` is the pair's percentage of all threads that started in its ``first_folder`` and have a response.
    """
    return thread_stats.folder_handoffs(read_input(spark, data_dir, "email_group"))


def response_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tail percentiles of response time by folder.

    Each thread is counted once, in the folder of its first message. Percentiles are observed values, not interpolated.
    """
    return thread_stats.response_time_percentiles(
        read_input(spark, data_dir, "email_group")
    )


def approx_response_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of response time by folder and week, without sorting.

    Weeks start on Monday. The rank error is at most 0.1%.
    """
    return sketches.approx_response_percentiles(
        read_input(spark, data_dir, "email_group")
    )


def sender_response_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's count of threads opened, count of those with a response, and average response time."""
    return thread_stats.sender_response_summary(
        read_input(spark, data_dir, "email_group")
    )


def response_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count threads awaiting a response by folder and date, to track the support backlog."""
    return thread_stats.response_backlog(read_input(spark, data_dir, "email_group"))


def late_arrivals_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each load, count the late-arriving emails and the existing threads that gained an earlier first message.

    An email is late if it was loaded more than a day after the UTC date on which it was received.
    """
    return lateness.summarize_late_arrivals(read_input(spark, data_dir, "email_group"))


def response_metric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find threads whose stored sender or folder is stale because upserts update only ``response_time_seconds``.

    The ``stored_`` columns hold the values first inserted on ``written_on``, assuming a refresh after every load.
    """
    return lateness.find_response_metric_drift(
        read_input(spark, data_dir, "email_group")
    )
