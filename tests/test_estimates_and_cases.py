"""Check queries that have no SQL equivalent against exact, brute-force results."""

import math
import re
from datetime import timedelta

from quaydesk.queries import common_sql, reports, text, threads
from tests.building import fetch, read_table, make_stored_email, parse_utc, write_tables
from tests.comparing import find_connected_components, sorted_rows, run_sql


def assert_percentiles_are_within_half_a_percent_of_their_rank(spark, data_dir):
    sql = f"""
        SELECT r.folder, date_trunc('week', received_date)::DATE, list_sort(list(response_time_seconds))
        FROM {common_sql.responses()} r JOIN {common_sql.rank_thread_messages()} USING (thread_id) WHERE n = 1 GROUP BY ALL
    """
    estimates = sorted_rows(threads.approx_response_percentiles(spark, data_dir))
    for estimate, (folder, week, values) in zip(
        estimates, sorted_rows(run_sql(sql, data_dir)), strict=True
    ):
        assert estimate[:3] == (folder, week, len(values))
        for value, quantile in zip(estimate[3:], (0.5, 0.9, 0.99), strict=True):
            low = math.floor((quantile - 0.005) * len(values))
            high = math.ceil((quantile + 0.005) * len(values))
            assert values[max(low, 1) - 1] <= value <= values[high - 1]


def test_approx_percentiles(spark, data_dir):
    assert_percentiles_are_within_half_a_percent_of_their_rank(spark, data_dir)


def test_approx_percentiles_with_compressed_and_merged_sketches(scattered, tmp_path):
    emails = []
    for n in range(40_000):
        replied_at = (
            parse_utc("2024-03-04") + timedelta(seconds=n * n % 999_983)
        ).isoformat()
        emails += [
            make_stored_email(f"a{n}", f"t{n}", "2024-03-04"),
            make_stored_email(f"b{n}", f"t{n}", replied_at),
        ]
    data_dir = write_tables(tmp_path, {"email_group": emails})
    assert_percentiles_are_within_half_a_percent_of_their_rank(scattered, data_dir)


def assert_distinct_counts_are_close(spark, data_dir):
    sql = """
        SELECT folder, received_date, count(*), count(DISTINCT lower(from_email)), count(DISTINCT thread_id)
        FROM email_group GROUP BY CUBE (folder, received_date) HAVING count(*) > 0
    """
    estimates = sorted_rows(
        reports.approx_distinct_senders(spark, data_dir).drop("grain")
    )
    for estimate, expected in zip(
        estimates, sorted_rows(run_sql(sql, data_dir)), strict=True
    ):
        assert estimate[:3] == expected[:3]
        for approx_count, exact_count in zip(estimate[3:], expected[3:]):
            assert abs(approx_count - exact_count) <= (
                max(3, 0.05 * exact_count) if exact_count else 0
            )


def test_approx_distinct_counts(spark, data_dir):
    assert_distinct_counts_are_close(spark, data_dir)


def test_approx_distinct_counts_at_high_cardinality(spark, tmp_path):
    emails = [
        make_stored_email(
            f"e{n}", f"t{n // 2}", f"2024-03-0{n % 3 + 1}", f"s{n}@x.example"
        )
        for n in range(90_000)
    ]
    assert_distinct_counts_are_close(
        spark, write_tables(tmp_path, {"email_group": emails})
    )


def assert_frequent_shipments_are_found(spark, data_dir):
    sql = f"SELECT upper(found_id), count(*) FROM {common_sql.FETCHED_MESSAGES} WHERE found_id IS NOT NULL GROUP BY ALL"
    exact_counts = dict(sorted_rows(run_sql(sql, data_dir)))
    total = sum(exact_counts.values())
    estimates = sorted_rows(text.approx_frequent_entities(spark, data_dir))
    assert {key for key, count in exact_counts.items() if count >= 0.001 * total} <= {
        key for key, _, _ in estimates
    }
    for key, estimate, reported_total in estimates:
        assert reported_total == total
        assert exact_counts[key] >= 0.0005 * total >= abs(estimate - exact_counts[key])


def test_frequent_shipments(spark, data_dir):
    assert_frequent_shipments_are_found(spark, data_dir)


def test_frequent_shipments_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    shipment_ids = [f"SHIP{chr(65 + n // 9000)} {n % 9000}" for n in range(90_000)]
    shipment_ids += [f"BOX{n:03}" for n in range(150) for _ in range(n)]
    messages = [
        fetch(n, f"e{n}", shipment_id) for n, shipment_id in enumerate(shipment_ids)
    ]
    assert_frequent_shipments_are_found(
        spark, write_tables(tmp_path, {"inbox_messages": messages})
    )


def test_cases_match_connected_components(scattered, data_dir):
    known_ids = {
        row["id"].upper() for row in read_table(data_dir, "entities") if row["id"]
    }
    edges = []
    messages = run_sql(
        f"SELECT email_id, thread_id, content FROM {common_sql.FETCHED_MESSAGES}",
        data_dir,
    )
    for email_id, thread_id, content in sorted_rows(messages):
        mentioned_ids = {
            match.upper()
            for match in re.findall(common_sql.ID_PATTERN.strip("'"), content)
        }
        edges += [
            (("message", email_id), ("shipment", key))
            for key in mentioned_ids & known_ids
        ]
        edges.append(
            (
                ("message", email_id),
                ("message", email_id) if thread_id is None else ("thread", thread_id),
            )
        )
    cases = [
        [node_id for kind, node_id in group if kind == "message"]
        for group in find_connected_components(edges)
    ]
    expected = sorted(
        (email_id, min(case), len(case)) for case in cases for email_id in case
    )
    assert sorted_rows(text.link_threads_into_cases(scattered, data_dir)) == expected
