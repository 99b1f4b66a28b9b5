"""Tests for payloads that exceed Spark's JSON parser limits. All payloads, including malformed ones, are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit, repeat
from pyspark.sql.types import ArrayType, StringType, StructType, VariantType

from moodtape.functions.json import MAX_DOCUMENT_BYTES
from moodtape.functions.json_scan import scan_object
from moodtape.operators import feeds
from moodtape.sources.tables import FEED_POLLS
from moodtape.streaming.intake import stream_feed_ingest
from tests import awkward
from tests.builders import create_df, poll, write_tables
from tests.compare import collect_rows

FIELDS_EXCEEDING_LIMITS = [
    f'"deep": {"[" * 1100}{"]" * 1100}',
    f'"long": {"7" * 1100}',
    f'"{"k" * 60_000}": 0',
]

SCHEMA = (
    StructType()
    .add("a", VariantType())
    .add("b", ArrayType(StructType().add("a", StringType())))
)

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(max_size=5),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from("abc"), children),
    max_leaves=10,
)
JSON_FRAGMENTS = [
    *'{}[]:,"\\ \n\f0-.e',
    '"a"',
    '"a":',
    '"\\u12"',
    '"\t"',
    "12",
    "true",
    "nul",
    "'a'",
    "[]",
    "{}",
]


@given(
    st.dictionaries(st.sampled_from("abc"), JSON_VALUES),
    st.sampled_from([None, 1]),
    st.booleans(),
)
def test_scan_keeps_only_schema_fields(document, indent, ensure_ascii):
    envelope, entries = scan_object(
        json.dumps(document, indent=indent, ensure_ascii=ensure_ascii), SCHEMA
    )
    items = document["b"] if isinstance(document.get("b"), list) else []
    expected_fields = {name: value for name, value in document.items() if name != "c"}
    assert json.loads(envelope) == expected_fields | ({"b": []} if items else {})
    pruned = [
        (
            {key: item[key] for key in item if key == "a"}
            if isinstance(item, dict)
            else item
        )
        for item in items
    ]
    assert list(map(json.loads, entries)) == pruned


@settings(max_examples=1000)
@given(
    st.sampled_from(['{"a":%s}', '{"b":[%s]}', '{"c":[1%s]}', "{%s}", "{}%s"]),
    st.lists(st.sampled_from(JSON_FRAGMENTS)),
)
def test_scan_accepts_well_formed_and_rejects_malformed_json(template, fragments):
    text = template % "".join(fragments)
    try:
        is_well_formed = json.loads(text) is not None
    except ValueError:
        is_well_formed = False
    assert (scan_object(text, SCHEMA) is not None) == is_well_formed


def test_scan_keeps_last_duplicate_key_and_handles_deep_nesting():
    assert scan_object('{"b": [1], "a": 1, "\\u0061": 2, "b": null}', SCHEMA) == (
        '{"b":null,"a":2}',
        [],
    )
    assert scan_object('{"c":' * 100_000 + "1" + "}" * 100_000, SCHEMA) == ("{}", [])
    assert scan_object('{"c":' * 100_000 + "1" + "}" * 99_999, SCHEMA) is None


@pytest.mark.parametrize(
    "read",
    [feeds.price_rows, feeds.news_rows, feeds.post_rows, feeds.polled_interest, None],
)
def test_unused_field_exceeding_parser_limits_does_not_affect_output(spark, read):
    def add_oversized_field(row: dict) -> dict:
        payload = row["payload"] and row["payload"].replace(
            '{"', f'{{{FIELDS_EXCEEDING_LIMITS[row["poll_id"] % 3]}, "', 1
        )
        return row | {"payload": payload}

    read = read or (lambda polls_df: feeds.validate_polls(polls_df).drop("payload"))
    polls = awkward.tables()["feed_polls"]
    expected = collect_rows(read(create_df(spark, FEED_POLLS.ddl, polls)))
    assert (
        expected
        and collect_rows(
            read(
                create_df(spark, FEED_POLLS.ddl, list(map(add_oversized_field, polls)))
            )
        )
        == expected
    )


def test_selected_field_exceeding_parser_limits_keeps_raw_text(spark):
    digits = "7" * 1100
    nested = "[" * 1100 + "]" * 1100
    polls_df = create_df(
        spark,
        FEED_POLLS.ddl,
        [poll(1, "news", f'{{"articles": [{{"url": {digits}, "title": {nested}}}]}}')],
    )
    assert collect_rows(feeds.news_rows(polls_df), "url", "title") == [(digits, nested)]


def test_stream_ingests_polls_exceeding_parser_limits(spark, tmp_path):
    polls = [
        poll(n, "price", f'{{{field}, "data": {{"amount": "5"}}}}')
        for n, field in enumerate(FIELDS_EXCEEDING_LIMITS)
    ]
    assert (
        collect_rows(
            stream_feed_ingest(spark, write_tables(tmp_path, feed_polls=polls)),
            "rows_written",
        )
        == [(1,)] * 3
    )


def make_large_poll(spark, prefix: str, padding_bytes: int, suffix: str):
    padding = repeat(col("poll_id").cast("string"), padding_bytes)
    polls_df = create_df(spark, FEED_POLLS.ddl, [poll(1, "news", None)]).repartition(1)
    return polls_df.withColumn("payload", concat(lit(prefix), padding, lit(suffix)))


def test_poll_validation_is_independent_of_payload_size(spark):
    valid_df = make_large_poll(
        spark, '{"articles": [{}, {}], "padding": "', MAX_DOCUMENT_BYTES, '"}'
    )
    assert collect_rows(feeds.validate_polls(valid_df), "verdict", "entries") == [
        ("ok", 2)
    ]
    malformed_df = make_large_poll(spark, '{"articles": [{"title": "', 65 << 20, '"}}')
    assert collect_rows(feeds.validate_polls(malformed_df), "verdict") == [
        ("malformed",)
    ]
