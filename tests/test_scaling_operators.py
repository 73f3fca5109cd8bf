"""Tests that the generic operators match their naive equivalents and spread hot keys across partitions."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from quaydesk.operators import components, intervals, keyed
from quaydesk.operators.ordering import number_in_groups, number_rows
from tests.building import create_df
from tests.comparing import (
    assert_results_equal,
    find_connected_components,
    get_physical_plan,
    sorted_rows,
    shuffled_subplans,
)


def largest_partition_fraction(df) -> float:
    sizes = [
        size for _, size in sorted_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(scattered):
    """Return a DataFrame where a third of the rows share one hot key and another third have a null key."""
    return scattered.range(0, 9000, 1, 5).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_plain_join_and_spreads_hot_and_null_keys(
    scattered, skewed, how
):
    lookup_df = scattered.range(5000).selectExpr("id AS key", "-id AS value")
    joined_df = keyed.salted_join(skewed, lookup_df, ["key"], ["id"], how)
    assert_results_equal(joined_df, skewed.join(lookup_df, "key", how))
    assert largest_partition_fraction(joined_df) < 0.2


def test_salted_join_preserves_rows_when_hot_keys_exceed_limit(scattered, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_HOT_KEYS", 2)
    df = scattered.range(500).selectExpr("id", "id % 10 AS key")
    lookup_df = scattered.range(10).selectExpr("id AS key", "-id AS value")
    assert_results_equal(
        keyed.salted_join(df, lookup_df, ["key"], ["id"]), df.join(lookup_df, "key")
    )


def test_salted_join_spreads_duplicate_rows_and_matches_across_integer_types(scattered):
    duplicates_df = scattered.range(0, 6000, 1, 60).selectExpr("1 AS id", "7 AS key")
    joined_df = keyed.salted_join(
        duplicates_df,
        scattered.range(10).selectExpr("id AS key"),
        ["key"],
        ["id"],
        "inner",
    )
    assert joined_df.count() == 6000
    assert largest_partition_fraction(joined_df) < 0.3


def test_salted_join_skips_hot_key_detection_for_broadcast_table(spark):
    joined_df = keyed.salted_join(spark.range(10**9), spark.range(5), ["id"], ["id"])
    assert shuffled_subplans(joined_df) == []


def test_repartition_with_salt_spreads_hot_keys(skewed):
    assert (
        largest_partition_fraction(keyed.repartition_with_salt(skewed, ["key"], ["id"]))
        < 0.2
    )


def test_top_n_per_key_applies_group_limit_before_shuffle(skewed):
    assert "row_number(), 2, Partial" in get_physical_plan(
        keyed.top_n_per_key(skewed, ["key"], ["id"], 2, "place")
    )


def test_top_n_per_key_uses_two_window_stages_for_large_n(scattered):
    df = scattered.range(0, 9000, 1, 3).selectExpr("id", "0 AS key")
    top_df = keyed.top_n_per_key(df, ["key"], [F.desc("id")], 1500, "place")
    assert get_physical_plan(top_df).count(") Window\n") == 2
    assert sorted_rows(top_df, "place", "id") == [
        (rank, 9000 - rank) for rank in range(1, 1501)
    ]


@pytest.mark.parametrize(("limit", "kept"), [(3, 3), (2, 100)])
def test_key_filter_broadcasts_only_a_small_batch(scattered, monkeypatch, limit, kept):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", limit)
    three_keys_df = scattered.range(30).selectExpr("id % 3 AS id")
    assert (
        keyed.build_key_filter(three_keys_df, ["id"])(scattered.range(100)).count()
        == kept
    )


def test_key_filter_has_no_false_negatives_and_few_false_positives(scattered):
    history_df = scattered.range(300_000).selectExpr("id", "'thread ' || id AS key")
    batch_df = history_df.filter("id < 45000")
    filtered_df = keyed.build_key_filter(batch_df, ["key"])(history_df)
    assert filtered_df.filter("id < 45000").count() == 45_000
    assert filtered_df.filter("id >= 45000").count() < 0.015 * 255_000


def test_number_rows(skewed):
    numbered_df = number_rows(skewed, [F.desc("id")], "place")
    assert sorted_rows(numbered_df, "place", "id") == [
        (row_number, 9000 - row_number) for row_number in range(1, 9001)
    ]
    assert largest_partition_fraction(numbered_df) < 0.2


def test_recomputation_after_shuffle_file_loss_is_deterministic(scattered, skewed):
    numbered_df = number_in_groups(skewed, "key", ["id"], "id")
    joined_df = keyed.salted_join(
        numbered_df,
        scattered.range(5000).selectExpr("id AS key", "-id AS value"),
        ["key"],
        ["id"],
    )
    result_df = joined_df.withColumn("partition", F.spark_partition_id())
    original_rows = sorted_rows(result_df)
    spark_env = scattered.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted_rows(result_df) == original_rows


@pytest.mark.parametrize("size", [0, 3, 400])
def test_number_in_groups_handles_groups_spanning_partitions(scattered, size):
    rng = Random(size)
    rows = [
        (rng.choice([None, 5, 5, rng.randrange(12)]), n, rng.choice([None, n]))
        for n in range(size)
    ]
    expected = []
    for key, group in groupby(
        sorted(rows, key=lambda row: (row[0] is None, row[:2])), key=lambda row: row[0]
    ):
        previous = None
        for group_position, (_, n, value) in enumerate(group, 1):
            expected.append(
                (
                    n,
                    len(expected) + 1,
                    *((None, None) if key is None else (group_position, previous)),
                )
            )
            previous = value

    numbered_df = number_in_groups(
        create_df(scattered, "key int, n int, value int", rows), "key", ["n"], "value"
    )
    assert sorted_rows(
        numbered_df, "n", "position", "group_position", "previous"
    ) == sorted(expected)


@pytest.mark.parametrize("fan_out", [3, intervals.FAN_OUT])
def test_min_over_covering_intervals_matches_brute_force(
    scattered, monkeypatch, fan_out
):
    monkeypatch.setattr(intervals, "FAN_OUT", fan_out)
    rng = Random(fan_out)
    interval_rows = []
    for value in range(200):
        start = rng.randrange(300)
        interval_rows.append(
            (rng.choice("aab"), start, start + rng.randrange(value + 1), value)
        )
    point_rows = [
        (rng.choice("aabc"), rng.randrange(-5, 500), point_id)
        for point_id in range(1500)
    ]
    expected = {}
    for key, position, point_id in point_rows:
        if covering_values := [
            value
            for interval_key, start, end, value in interval_rows
            if interval_key == key and start <= position < end
        ]:
            expected[point_id] = min(covering_values)

    result_df = intervals.min_over_covering_intervals(
        create_df(scattered, "key string, at bigint, point int", point_rows),
        create_df(
            scattered,
            "key string, since bigint, until bigint, value int",
            interval_rows,
        ),
    )
    assert dict(sorted_rows(result_df, "point", "value")) == expected


@pytest.mark.parametrize("piece_size", [200, components.EDGES_PER_PIECE])
def test_connected_components_on_chain_star_and_random_graphs(
    scattered, monkeypatch, piece_size
):
    monkeypatch.setattr(keyed, "ROWS_PER_SALT", 50)
    monkeypatch.setattr(components, "EDGES_PER_PIECE", piece_size)
    rng = Random(3)
    edges = [(f"chain {n}", f"chain {n + 1}") for n in range(3000)]
    edges += [("hub", f"leaf {n}") for n in range(1500)] + [("loop", "loop")]
    edges += [
        (f"any {rng.randrange(900)}", f"any {rng.randrange(900)}") for _ in range(500)
    ]

    components_df = components.connected_components(
        create_df(scattered, "a string, b string", edges)
    )
    groups = groupby(
        sorted_rows(components_df, "component", "node"), key=lambda row: row[0]
    )
    assert sorted([node for _, node in group] for _, group in groups) == sorted(
        map(sorted, find_connected_components(edges))
    )
