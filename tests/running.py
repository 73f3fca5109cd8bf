"""Helpers for running queries in tests."""

from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from unittest.mock import patch

import pyarrow as pa
from pyspark.sql import SparkSession

from quaydesk.operators import keyed
from quaydesk.queries.catalog import Query

# Force small inputs through the execution paths used on a large cluster, in a time zone far from UTC.
FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}

# Each query uses roughly one core on small tables.
MAX_CONCURRENT_QUERIES = 5


@contextmanager
def scattering(spark: SparkSession) -> Iterator[None]:
    """Temporarily force shuffle joins, disable partition coalescing and lower the key salting threshold."""
    original_conf = {key: spark.conf.get(key) for key in FORCE_SHUFFLE_CONF}
    for key, value in FORCE_SHUFFLE_CONF.items():
        spark.conf.set(key, value)
    try:
        with patch.object(keyed, "ROWS_PER_SALT", 3):
            yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def started_together(
    queries: Iterable[Query], spark: SparkSession, data_dir: str
) -> Iterator[dict[Query, Future[pa.Table]]]:
    """Run queries concurrently in a thread pool and yield a mapping from each query to its future."""
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    try:
        yield {
            query: pool.submit(lambda query: query(spark, data_dir).toArrow(), query)
            for query in queries
        }
    finally:
        pool.shutdown(cancel_futures=True)
