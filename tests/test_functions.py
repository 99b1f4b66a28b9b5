"""Tests for column expressions on literal inputs. The malformed markup and JSON are synthetic."""

import sys
import time
from datetime import date, datetime, timedelta, timezone
from random import Random

import pytest
from pyspark.sql.functions import col, length, lit, struct

from moodtape.functions import html, json, numbers, replies, scores, text, times, urls
from moodtape.plans.scrape import article_text_extract
from moodtape.plans.scrape_sql import ARTICLE_TEXT_EXTRACT
from tests.builders import capture, evaluate, assign_ids, write_tables
from tests.compare import assert_matches_sql


@pytest.fixture
def check(spark):
    def assert_cases(expression, cases: dict, data_type: str = "string") -> None:
        assert (
            dict(zip(cases, evaluate(spark, expression, list(cases), data_type)))
            == cases
        )

    return assert_cases


def test_url_validation_and_domain_extraction(check):
    cases = {
        "https://www.a.test/x": (True, "a.test"),
        "https://awww.b.test": (True, "ab.test"),
        "https://wwwww.w.test": (True, "www.test"),
        "http://u@WWW.C.test:8080/p?q": (True, "u@WWW.C.test:8080"),
        "https://a_b.test/a b": (True, "a_b.test"),
        "git+ssh://h#x": (True, "h"),
        "https://[::1]/[": (True, "[::1]"),
        "//h/x": (False, "h"),
        "a.test/x": (False, ""),
        "https:///x": (False, ""),
        " https://a.test": (False, ""),
        "": (False, ""),
        "http://[bad/x": (False, "unknown"),
        None: (None, None),
    }
    check(struct(urls.is_valid_url("value"), urls.url_domain("value")), cases)


def test_url_site_normalizes_host_variants(check):
    check(
        urls.url_site("value"),
        dict.fromkeys(["http://u@WWW.C.test:8080/p", "https://c.test"], "c.test"),
    )


def test_parse_tick_time_requires_valid_timestamp_in_exact_format(check):
    invalid = [
        "2023-02-29T10:00:00",
        "2024-01-30T24:00:00",
        "2024-01-30T10:00:60",
        "2024-1-30T10:00:00",
    ]
    invalid += [
        "2024-01-30T10:00:00.",
        "2024-01-30T10:00:00.1234567",
        "2024-01-30T10:00:00\n",
        "2024-01-30",
        None,
    ]
    valid = {
        "2024-02-29T10:00:00.5": datetime(2024, 2, 29, 10, 0, 0, 500000),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    check(times.parse_tick_time("value"), {**valid, **dict.fromkeys(invalid)})


def test_iso_times_are_converted_to_utc(check):
    valid = [
        "2024-01-30T00:00Z",
        "2024-01-29T19:00:00-05:00",
        "2024-01-30T05:30+0530",
        "2024-01-30T01:00:00.0+01",
    ]
    invalid = ["2024-01-30T00:00:00", "2024-01-30T00:00:00+99:00", "yesterday", ""]
    check(
        times.parse_iso_time("value"),
        dict.fromkeys(valid, datetime(2024, 1, 30)) | dict.fromkeys(invalid),
    )


def test_formatting_and_truncation_ignore_session_time_zone(check):
    conversions = struct(
        times.format_tick_time("value"),
        times.hour_start("value"),
        times.utc_date("value"),
        times.from_utc_clock(times.to_utc_clock("value")) == col("value"),
    )
    cases = {
        datetime(2024, 3, 10, 2, 30): (
            "2024-03-10T02:30:00",
            datetime(2024, 3, 10, 2),
            date(2024, 3, 10),
            True,
        ),
        datetime(1969, 12, 31, 23, 59, 59, 1200): (
            "1969-12-31T23:59:59.001200",
            datetime(1969, 12, 31, 23),
            date(1969, 12, 31),
            True,
        ),
    }
    check(conversions, cases, "timestamp")


def test_datetime_arguments_are_normalized_to_utc():
    timestamp = datetime(
        2024, 1, 30, 5, 45, tzinfo=timezone(timedelta(hours=5, minutes=30))
    )
    assert times.ceil_hour(timestamp) == times.in_utc(datetime(2024, 1, 30, 1))
    assert times.ceil_hour(datetime(2024, 1, 30, 1)) == times.in_utc(
        datetime(2024, 1, 30, 1)
    )
    assert times.run_label("job", timestamp) == "job-20240130T001500"


def test_parse_price_accepts_only_positive_decimals(check):
    invalid = [
        "0",
        "0.00",
        "-1",
        "+1",
        "1e3",
        "1,5",
        "1.",
        ".5",
        " 1",
        "NaN",
        "٣",
        "9" * 400,
        "",
        None,
    ]
    check(
        numbers.parse_price("value"),
        {"012.50": 12.5, "7": 7.0, **dict.fromkeys(invalid)},
    )


def test_clamp_keeps_nulls(check):
    check(
        numbers.clamp("value", -1.0, 1.0),
        {-3.0: -1.0, 0.25: 0.25, 1.7: 1.0, None: None},
        "double",
    )


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(text.WHITE_SPACE)
        == {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
        - separators
    )


def test_word_tokenization(check):
    check(
        text.words("value"),
        {
            "Émile's C3_po,\n日本": ["émile", "s", "c3", "po", "日本"],
            " - ": [],
            None: None,
        },
    )


def test_keywords_are_matched_literally(check):
    cases = {
        "I like C++.": True,
        "c++11": False,
        "éc++": False,
        "ccc": False,
        None: None,
    }
    check(text.contains_keyword("value", lit("c++"), whole_word=True), cases)


def test_entities_are_decoded_once(check):
    cases = {
        "&amp;lt; &#38;gt; &&lt;": "&lt; &gt; &<",
        "&#233;&#XE9;&#x0001F600;&#65279;": "éé\U0001f600\ufeff",
        "&#0;&#xD800;&#1114112;&#99999999999999999999;": "\ufffd" * 4,
        "&copy; &AMP; &lt &#; lt; &": "&copy; &AMP; &lt &#; lt; &",
    }
    check(html.decode_entities("value"), cases)


def test_extracts_text_from_post_html(check):
    cases = {
        "#<span>x</span>": "# x",
        "<p> a  b </p>\n<p>&nbsp;c&#32;</p>": "a  b c",
        "a<!-- <b> -->b": "a b",
        "1 < 2 &lt;b&gt; <3": "1 < 2 <b> <3",
        "<br>": "",
        None: "",
    }
    check(html.html_to_text("value"), cases)


def test_extracts_text_from_article_html(check):
    cases = {
        "<body>b<main>m<ARTICLE class=x>a</article ><article>second</article></main>": "a",
        "<body>b<main>m</main>": "m",
        "head<body>b</body>tail": "b",
        "<article></article><main>m</main>": None,
        "<script>'<article>'<!--</script>x<!-- <style> -->y<style>open": "xy",
        "a<nav>1<nav>2</nav>b</nav>c<footer>open": "abc",
        "<navbar>kept</navbar><pre>too</pre>": "kepttoo",
        "a <p>\t b&nbsp; c\r\n<br/>\n<h6>d</h6><b>e</b>f": "a\nb c\nd\nef",
        "1 < 2 <p> 3 <> 4 &lt;p&gt; <": "1 3 4 <p> <",
        "a\u2028b \u00a0 \n c&#10;d": "a b\nc\nd",
        " ": None,
        None: None,
    }
    check(html.article_text("value"), cases)


def test_article_extraction_matches_sql_on_random_markup(spark, tmp_path):
    tags = [
        "script",
        "STYLE",
        "article",
        "Main",
        "body",
        "nav",
        "form",
        "p",
        "br",
        "h3",
        "b",
        "navbar",
        "pre",
    ]
    tokens = [
        template.format(tag)
        for tag in tags
        for template in ("<{}>", "</{}>", "<{} a=b>", "</{}\n>")
    ]
    tokens += [
        "<!--x-->",
        "<!-- <p> -->",
        " ",
        "\n",
        "\xa0",
        "\r",
        "&amp;",
        "&#10;",
        "lt;",
        "&",
        "word",
        "é",
        ">",
    ] * 4
    rng = Random(1)
    pages = [
        capture("u", "requests", body="".join(rng.choices(tokens, k=rng.randrange(30))))
        for _ in range(3000)
    ]
    data_dir = write_tables(tmp_path, page_captures=assign_ids("capture_id", pages))
    assert_matches_sql(
        article_text_extract(spark, data_dir), data_dir, ARTICLE_TEXT_EXTRACT
    )


def test_long_pages_are_extracted_without_truncation(spark):
    pages = [f"<article>{'<p>word</p>' * 200_000}", f"a{' ' * 500_000}b", "<" * 300_000]
    pages.append("<script <main <nav <p x" * 100_000)
    assert evaluate(spark, length(html.article_text("value")), pages) == [
        999_999,
        3,
        300_000,
        2_300_000,
    ]


def test_parse_json_object_requires_single_complete_object(check):
    malformed = [
        '{"a":1}x',
        '{"a":1}]',
        '{"a":1},0]',
        "{},{}",
        '{"a":1}}',
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
        "[{}]",
    ]
    cases = {
        ' {"a": "]"}\n': True,
        "{}": True,
        **dict.fromkeys([*malformed, "null", "", None], False),
    }
    check(json.parse_json_object("value").isNotNull(), cases)


def test_reply_cleanup(check):
    cases = {
        ' ```json\n{"a": 1}\n```\u00a0': '{"a":1}',
        '```\n{"a": 1}': '{"a":1}',
        "```\n{\n1\n}": "{1",
        '```{"a": 1}```': None,
        '{""a b"":1,,,\r\n}\t{}': '{"ab":1,,\r},{}',
        " ": "",
    }
    check(replies.clean_reply("value"), cases)


def test_index_zone_boundaries(check):
    cases = {
        25.0000004: "Extreme Fear",
        25.01: "Fear",
        40.0: "Neutral",
        60.0: "Neutral",
        60.01: "Greed",
    }
    check(
        scores.index_zone("value"),
        {**cases, 74.9999996: "Extreme Greed", None: None},
        "double",
    )


def test_reliability_tier_boundaries(check):
    check(
        scores.reliability_tier("value"),
        {0.49: "low", 0.5 - 1e-12: "medium", 0.75: "high"},
        "double",
    )


@pytest.mark.parametrize(
    "piece, kept", [("<a", True), ("<!--", True), ("<!--a>", False), ("< ", True)]
)
def test_pathological_megabyte_post_is_parsed_within_time_limit(spark, piece, kept):
    # The markup is intentionally malformed.
    suffix = piece * (1_000_000 // len(piece))
    start_time = time.monotonic()
    (actual,) = evaluate(
        spark, html.html_to_text("value"), [f"<p>a<!-- b --></p>{suffix}"]
    )
    assert (
        actual == (f"a {suffix.strip()}" if kept else "a")
        and time.monotonic() - start_time < 20
    )
