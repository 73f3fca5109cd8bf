"""Skew-tolerant ranking, join and filter operators for data in which one key may hold a large share of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A key is hot if it holds more than 1 / MAX_HOT_KEYS of all rows and more than ROWS_PER_SALT rows.
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 200

# The Bloom filter uses one block of eight 64-bit words for up to 48 keys, giving a false positive rate of about 1%.
# The largest filter has 2^20 blocks, which take about 100 MB as a broadcast table.
WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 48
MAX_BROADCAST_KEYS = 50_000_000

KeyFilter = Callable[[DataFrame], DataFrame]


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, sorted by ``order_by``, with a 1-based row number in ``rank_col``.

    Spark plans this as a ``WindowGroupLimit`` on both sides of the shuffle: each map task emits at most
    ``n`` rows per key, so no single task receives an entire skewed group. If ``n`` exceeds the threshold for
    that optimization, an extra shuffle applies the same per-partition limit.
    """

    def limit_per_group(df: DataFrame, *group_cols: str) -> DataFrame:
        window = Window.partitionBy(*group_cols).orderBy(*order_by)
        return df.withColumn(rank_col, F.row_number().over(window)).filter(
            f"{rank_col} <= {n:d}"
        )

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df.withColumn("_task", F.spark_partition_id()), *keys, "_task"
        ).drop("_task", rank_col)
    return limit_per_group(df, *keys)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``, reducing each group before the shuffle."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether Spark will auto-broadcast this table, based on the size estimated from its input files."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        threshold >= 0
        and int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``table`` with one row per key, salting hot keys to distribute them across tasks.

    Each hot key gets a number of salts proportional to its row count, and only hot keys are replicated in
    ``table``. Null keys never match and are also salted. Adaptive query execution cannot handle this case, as
    it splits a skewed join only if neither side was just aggregated on the join key.

    ``spread_by`` lists columns that distinguish rows with the same key. Key frequencies are computed in a
    separate pass over ``df``, or over ``profile``, a cheaper DataFrame with the same hot keys. Salting is
    skipped if Spark will broadcast ``table``.
    """
    if is_broadcastable(table):
        return df.join(table, list(keys), how)
    hot_keys = _find_hot_keys(df if profile is None else profile, keys)
    all_salts = F.expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
    replicated = _with_salt(table, hot_keys, keys, all_salts)
    salted = _with_salt(df, hot_keys, keys, _row_salt(keys, spread_by))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def repartition_with_salt(
    df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Repartition by key, salting hot keys to distribute them across multiple partitions."""
    salted = _with_salt(df, _find_hot_keys(df, keys), keys, _row_salt(keys, spread_by))
    return salted.hint("rebalance", *keys, "_salt").drop("_salt")


def keep_all(table: DataFrame) -> DataFrame:
    """Return ``table`` unchanged, as a no-op key filter."""
    return table


def build_key_filter(batch: DataFrame, keys: Sequence[str]) -> KeyFilter:
    """Build a filter that keeps every row whose key is in ``batch``, with possible false positives.

    Small key sets use a semi join that Spark auto-broadcasts. Larger sets, up to an estimated ``MAX_BROADCAST_KEYS``,
    are broadcast as a blocked Bloom filter, which prunes a large history during the scan. Above that, the filter
    is a no-op. This is only an optimization: a caller's result must not depend on which false positives pass.
    """
    if is_broadcastable(
        batch_keys := batch.select(*keys).toDF(*(f"_own_{key}" for key in keys))
    ):
        join_condition = F.expr(" AND ".join(f"{key} = _own_{key}" for key in keys))
        return lambda table: table.join(batch_keys, join_condition, "left_semi")
    num_keys = batch.selectExpr(f"approx_count_distinct({_key_hash(keys)})").first()[0]
    if num_keys > MAX_BROADCAST_KEYS:
        return keep_all
    key_hash = _key_hash(keys)
    block_index = (
        f"pmod(xxhash64({key_hash}), {2 ** (num_keys // KEYS_PER_BLOCK).bit_length()})"
    )
    bit_masks = {
        f"_word{i}": f"shiftleft(1L, int(shiftright({key_hash}, {6 * i}) & 63))"
        for i in range(WORDS_PER_BLOCK)
    }
    word_aggs = [
        F.expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items()
    ]
    bloom_blocks = F.broadcast(
        batch.groupBy(F.expr(f"{block_index} AS _block")).agg(*word_aggs)
    )
    all_bits_set = " AND ".join(
        f"({word} & {mask}) != 0" for word, mask in bit_masks.items()
    )
    return lambda table: table.join(
        bloom_blocks, F.expr(f"{block_index} = _block AND {all_bits_set}"), "left_semi"
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash and salt count (``_salts``) of each hot key. The result has at most ``MAX_HOT_KEYS`` rows."""
    key_counts = (
        df.filter(_keys_not_null(keys))
        .groupBy(F.expr(f"{_key_hash(keys)} AS _hot_key"))
        .count()
    )
    rows_per_salt = key_counts.selectExpr(
        f"greatest(sum(count) / {MAX_HOT_KEYS}, {ROWS_PER_SALT})"
    ).scalar()
    num_salts = F.ceil(F.col("count") / rows_per_salt).alias("_salts")
    return F.broadcast(key_counts.select("_hot_key", num_salts).filter("_salts > 1"))


def _with_salt(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], salt: Column
) -> DataFrame:
    joined = df.join(hot_keys, F.expr(f"{_key_hash(keys)} = _hot_key"), "left")
    return joined.withColumn("_salt", salt).drop("_hot_key", "_salts")


def _row_salt(keys: Sequence[str], spread_by: Sequence[str]) -> Column:
    """Compute a row's salt. The partition ID separates exact duplicates and, unlike ``rand``, is stable on task retry."""
    num_salts = F.expr(
        f"if({_keys_not_null(keys)}, coalesce(_salts, 1), {MAX_HOT_KEYS})"
    )
    return F.pmod(F.xxhash64(*spread_by, F.spark_partition_id()), num_salts)


def _key_hash(keys: Sequence[str]) -> str:
    """Return SQL that hashes the keys as strings, so that equal ``int`` and ``bigint`` values get the same hash."""
    return f"xxhash64({', '.join(f'string({key})' for key in keys)})"


def _keys_not_null(keys: Sequence[str]) -> str:
    return " AND ".join(f"{key} IS NOT NULL" for key in keys)
