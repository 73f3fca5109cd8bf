"""Approximate aggregations using fixed-size mergeable sketches, for datasets too large to count or rank exactly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaydesk.functions.text import normalize_address
from quaydesk.functions.times import week_start
from quaydesk.operators.reports import grain_name
from quaydesk.operators.thread_stats import PERCENTILES
from quaydesk.operators.threads import get_first_messages_with_response

# The relative rank error is at most 1 / QUANTILE_ACCURACY. At a higher accuracy, partial aggregation would barely
# compress each task's values for a folder and week, so all of the busiest folder's values would shuffle to one task.
QUANTILE_ACCURACY = 1_000

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_PRECISION = 14

# With this many counters, the error in a key's count is under 0.022% of the total. A 0.075% threshold therefore
# keeps every key with a frequency of at least 0.1% and none below 0.05%, which leaves at most 2,000 keys.
FREQUENT_COUNTERS = 10_000
FREQUENT_SHARE = 0.00075
MAX_FREQUENT_KEYS = 2_000


def approx_response_percentiles(emails: DataFrame) -> DataFrame:
    """Estimate response time percentiles by the first message's folder and week, with exact thread counts."""
    estimates = F.percentile_approx(
        "response_time_seconds", [p / 100 for p in PERCENTILES], QUANTILE_ACCURACY
    )
    percentiles = [
        estimates[i].alias(f"p{p}_seconds") for i, p in enumerate(PERCENTILES)
    ]
    return (
        get_first_messages_with_response(emails)
        .groupBy("folder", week_start("received_date").alias("week_start"))
        .agg(F.count("*").alias("thread_count"), *percentiles)
    )


def approx_distinct_senders(emails: DataFrame) -> DataFrame:
    """Estimate distinct sender and thread counts at each grain. Coarser grains merge the daily sketches."""
    daily_sketches = emails.groupBy("folder", F.col("received_date").alias("date")).agg(
        F.count("*").alias("emails"),
        _build_distinct_sketch(normalize_address("from_email")).alias("senders"),
        _build_distinct_sketch(F.col("thread_id")).alias("threads"),
    )
    cube = daily_sketches.cube("folder", "date").agg(
        grain_name(),
        F.sum("emails").alias("email_count"),
        F.hll_sketch_estimate(F.hll_union_agg("senders")).alias("sender_count"),
        F.hll_sketch_estimate(F.hll_union_agg("threads")).alias("thread_count"),
    )
    return cube.select(
        "grain", "folder", "date", "email_count", "sender_count", "thread_count"
    )


def approx_frequent_entities(messages: DataFrame) -> DataFrame:
    """Return the ``entity_key`` values that occur in about 0.1% or more of the messages with a non-null key."""
    top_k_sql = (
        f"approx_top_k(entity_key, {MAX_FREQUENT_KEYS}, {FREQUENT_COUNTERS}) AS top"
    )
    return (
        messages.filter("entity_key IS NOT NULL")
        .selectExpr(top_k_sql, "count(*) AS total_emails")
        .selectExpr("inline(top) AS (entity_key, email_count)", "total_emails")
        .filter(f"email_count >= total_emails * {FREQUENT_SHARE}")
    )


def _build_distinct_sketch(column: Column) -> Column:
    """Build a HyperLogLog sketch of the non-null values, hashed first because the sketch skips empty strings."""
    return F.hll_sketch_agg(
        F.when(column.isNotNull(), F.xxhash64(column)), DISTINCT_PRECISION
    )
