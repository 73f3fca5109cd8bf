"""Tests for column expressions, focusing on inputs where Spark's default behaviour would give a different result."""

import json
import re
import sys
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quaydesk.functions import metrics, payloads, rules, text, times
from tests.building import create_df, parse_utc


def apply_column_function(spark, function, values, ddl="string"):
    df = create_df(spark, f"place int, value {ddl}", list(enumerate(values)))
    return df.orderBy("place").select(function(F.col("value"))).toArrow()[0].to_pylist()


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(text.WHITESPACE)
        == {c for c in map(chr, range(sys.maxunicode)) if c.isspace()} - separators
    )


def test_folder_and_entity_keys_are_normalised(spark):
    assert apply_column_function(
        spark, text.folder_key, [" ZOLL ÜBERSEE\t\n", " a b ", None]
    ) == ["zoll übersee", "a b", None]
    assert apply_column_function(spark, text.entity_key, [" straße 1", None]) == [
        " STRASSE 1",
        None,
    ]


def test_offset_applies_to_utc_timestamp_but_not_local_date_and_time(spark):
    timestamps = ["2024-03-01T23:30:00.1234567-05:00"]
    assert apply_column_function(spark, times.received_utc, timestamps) == [
        parse_utc("2024-03-02 04:30:00.123456")
    ]
    assert apply_column_function(
        spark, lambda value: times.split_iso_timestamp(value)[0], timestamps
    ) == [date(2024, 3, 1)]
    assert apply_column_function(
        spark, lambda value: times.split_iso_timestamp(value)[1], timestamps
    ) == ["23:30:00"]


def test_invalid_or_incomplete_timestamps_parse_to_null(spark):
    invalid = ["2024-02-30T09:15:00Z", "2024-03-01T10:00:00", "2024-03-01"]
    invalid += ["0000-01-01T00:00:00Z", "2024-03-01T10:00:00UTC"]
    assert apply_column_function(spark, times.received_utc, invalid) == [None] * len(
        invalid
    )


def test_utc_date_and_hour_ignore_session_time_zone(scattered):
    timestamps = [parse_utc("2024-03-01 23:59:59"), parse_utc("1969-12-31 23:30:00")]
    assert apply_column_function(
        scattered, times.utc_date, timestamps, "timestamp"
    ) == [date(2024, 3, 1), date(1969, 12, 31)]
    assert apply_column_function(
        scattered, times.utc_hour, timestamps, "timestamp"
    ) == [parse_utc("2024-03-01 23:00"), parse_utc("1969-12-31 23:00")]


def test_rounding_and_formatting(spark):
    values = [3.125, 0.125, 1.015, 1234.375]
    assert apply_column_function(
        spark, lambda value: metrics.round_metric(value, 2), values, "double"
    ) == [3.12, 0.12, 1.01, 1234.38]
    assert apply_column_function(
        spark, lambda value: metrics.format_metric(value, 2), values, "double"
    ) == [f"{v:.2f}" for v in values]


def test_keyword_domain_uses_keyword_priority_and_ascii_case_folding(spark):
    bodies = ["invoice for the CONTAINERS", "Customs invoice", "veſſel", None]
    assert apply_column_function(spark, rules.keyword_domain, bodies) == [
        "Track and Trace",
        "Customs",
        "Other",
        "Other",
    ]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["A", "AB", "a", "1", "12", " "])).map("".join),
        min_size=100,
        max_size=200,
    )
)
def test_id_pattern_matches_reference_regex(spark, bodies):
    reference_regex = re.compile("[A-Za-z]{3}[0-9]{3}|[A-Z]{3,} [0-9]{1,4}")
    assert apply_column_function(spark, rules.all_entities, bodies) == [
        reference_regex.findall(body) for body in bodies
    ]


def test_id_is_extracted_after_long_uppercase_sequence(spark):
    assert apply_column_function(
        spark, rules.first_entity, ["A" * 2_000_000 + ". abc123"]
    ) == ["abc123"]


def test_model_answers_are_cleaned(spark):
    assert apply_column_function(
        spark, rules.clean_domain, ["Customs\n", "customs", "Customs.", None]
    ) == ["Customs", *["Other"] * 3]
    assert apply_column_function(
        spark, rules.clean_entity, [" abc123\n", "None ", " ", None]
    ) == ["abc123", None, None, None]


@pytest.mark.parametrize(
    ("written", "names"),
    [
        (None, ["Inbox"]),
        ("[]", []),
        ('["a", ""]', ["a", ""]),
        ("[1]", None),
        ('["a"] x', None),
        ('["a"],0]', None),
    ],
)
def test_parse_folder_list(spark, written, names):
    assert apply_column_function(spark, payloads.parse_folder_list, [written]) == [
        names
    ]


def test_parse_page_requires_single_valid_json_object(default_session):
    # These synthetic pages are deliberately malformed.
    malformed = [
        None,
        "",
        "null",
        "5",
        '[{"value": []}]',
        '{"value": []} x',
        "{}{}",
        "{},{}",
        '{},"x":1',
        '{}],"x":[{}',
    ]
    malformed += [
        "{'value': []}",
        '{"value": [NaN]}',
        '{"value": [{"a": 1,}]}',
        '{"x": tru, "value": []}',
        '{"value": [',
    ]
    assert apply_column_function(default_session, payloads.parse_page, malformed) == [
        None
    ] * len(malformed)
    edge_cases = [" {} ", '{"value": 5, "error": null}', '{"value": [], "error": 1}']
    pages = apply_column_function(default_session, payloads.parse_page, edge_cases)
    assert [(page["items"], page["is_error"]) for page in pages] == [
        (None, False),
        (None, True),
        ([], False),
    ]


def test_parse_page_preserves_item_json_types(default_session):
    items = [
        {"id": "a"},
        None,
        7,
        "7",
        "null",
        True,
        [1],
        "",
        "]a[",
        'x"y\\',
        '{"id": "spelled"}',
    ]
    pages = [
        json.dumps({"value": subset}) for subset in (items, items[:1], items[-1:])
    ] + ['{"value": ["\\u007b}"]}']
    parsed = apply_column_function(
        default_session, lambda page: payloads.parse_page(page)["items"], pages
    )
    assert [[json.loads(item or "null") for item in page] for page in parsed] == [
        items,
        items[:1],
        items[-1:],
        ["{}"],
    ]


def test_payload_round_trip(spark):
    special_chars = 'a "b" \\ \r\n\x00 货 📦'
    [payload] = apply_column_function(
        spark,
        lambda value: payloads.build_outgoing_payload(value, value, value),
        [special_chars],
    )
    assert json.loads(payload) == {
        "message": {
            "subject": special_chars,
            "body": {"contentType": "Text", "content": special_chars},
            "toRecipients": [{"emailAddress": {"address": special_chars}}],
        }
    }
