"""Tests for the approximate aggregation jobs against exact results."""

import math
from collections import Counter

import pytest

from moodtape.operators import quality, social
from moodtape.plans import collection, sentiment
from moodtape.plans.common_sql import (
    POST_LINK,
    SCORED,
    parse_plain_time,
    url_domain,
    utc,
)
from moodtape.sources import tables
from moodtape.sources.warehouse import Warehouse
from tests.builders import at, listing, post, score, write_tables
from tests.compare import collect_rows, collect_sql_rows

EXACT_REACH_SQL = f"""
WITH posts AS (
    SELECT asset, {utc("created_at")}::DATE AS day, nullif(author, '') AS author, nullif({POST_LINK}, '') AS link
    FROM social_posts
)
SELECT d.asset, d.day, count(*) FILTER (p.day = d.day), count(DISTINCT author) FILTER (p.day = d.day),
       count(DISTINCT link) FILTER (p.day = d.day), count(DISTINCT author), count(DISTINCT link)
FROM (SELECT DISTINCT asset, day FROM posts) d JOIN posts p ON p.asset = d.asset AND d.day - p.day BETWEEN 0 AND 6
GROUP BY d.asset, d.day
"""

EXACT_DELAYS_SQL = f"""
SELECT asset, list(epoch(scored - published) ORDER BY scored - published)
FROM (SELECT asset, article_url AS url, min(scored_at) AS scored FROM ({SCORED}) GROUP BY ALL)
JOIN (SELECT url, min({parse_plain_time("published_at")}) AS published FROM news_articles GROUP BY url) USING (url)
WHERE published IS NOT NULL GROUP BY asset
"""


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write tables whose cardinality is too high for any of the sketches to be exact."""
    urls = [
        f"https://{'hot' if n % 3 == 0 else 'warm' if n % 60 == 1 else n}.test/{n}"
        for n in range(60_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        social_posts=[
            post(str(n), author=f"a{n // 2}", created_at=at(-24 * (n % 9)))
            for n in range(60_000)
        ],
        news_articles=[listing(url) for url in urls],
        article_sentiments=[
            score(at(seconds=n * 7919 % 60_000), 0.1, url) for n, url in enumerate(urls)
        ],
    )


@pytest.fixture(params=["awkward_dir", "crowded_dir", "empty_dir"])
def data(request):
    return request.getfixturevalue(request.param)


def test_reach_is_within_five_percent(spark, data):
    estimated = collect_rows(collection.approx_social_reach(spark, data))
    exact = collect_sql_rows(data, EXACT_REACH_SQL)
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3:] for row in estimated] == [
        pytest.approx(row[3:], rel=0.05, abs=2) for row in exact
    ]


def test_stored_sketches_estimate_reach_over_longer_window(
    spark, crowded_dir, work_dir
):
    collection.approx_social_reach(spark, crowded_dir, work_dir)
    reach_df = social.estimate_trailing_reach(
        Warehouse(spark, crowded_dir, work_dir).read(tables.REACH_SKETCHES), days=30
    )
    assert max(collect_rows(reach_df, "authors_30d", "links_30d")) == pytest.approx(
        (30_000, 60_000), rel=0.05
    )


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, data):
    estimated = collect_rows(sentiment.approx_scoring_delay_quantiles(spark, data))
    exact = dict(collect_sql_rows(data, EXACT_DELAYS_SQL))
    assert {row[0]: row[1] for row in estimated} == {
        asset: len(delays) for asset, delays in exact.items()
    }
    for asset, count, *quantiles in estimated:
        assert quantiles == sorted(quantiles)
        for level, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(1, math.floor((level - 0.005) * count))
            max_rank = math.ceil((level + 0.005) * count) + 1
            assert value in exact[asset][min_rank - 1 : max_rank]


def assert_heavy_domains(estimated: list[tuple], exact: Counter) -> None:
    total = exact.total()
    assert {domain for domain, count in exact.items() if count >= 0.01 * total} <= {
        row[0] for row in estimated
    }
    for domain, estimate, total_rows in estimated:
        assert total_rows == total and exact[domain] >= 0.005 * total
        assert abs(estimate - exact[domain]) <= math.ceil(0.002 * total)


def test_heavy_hitter_domains_are_within_error_bounds(spark, data):
    exact = collect_sql_rows(
        data,
        f"SELECT {url_domain('article_url')}, count(*) FROM article_sentiments GROUP BY 1",
    )
    assert_heavy_domains(
        collect_rows(sentiment.approx_heavy_domains(spark, data)), Counter(dict(exact))
    )


def test_heavy_hitters_include_empty_malformed_and_non_ascii_domains(spark):
    urls_df = spark.range(900, numPartitions=5).selectExpr(
        "elt(int(id % 3) + 1, 'x', '//[', '//é.日本') as article_url"
    )
    assert collect_rows(quality.find_heavy_hitter_domains(urls_df)) == [
        ("", 300, 900),
        ("unknown", 300, 900),
        ("é.日本", 300, 900),
    ]


def test_heavy_hitter_at_start_of_input_is_not_evicted(spark):
    urls_df = spark.range(400_000, numPartitions=10).selectExpr(
        "concat('//', if(id < 4000, -1, id)) as article_url"
    )
    exact = Counter(str(-1 if n < 4000 else n) for n in range(400_000))
    assert_heavy_domains(
        collect_rows(quality.find_heavy_hitter_domains(urls_df)), exact
    )
