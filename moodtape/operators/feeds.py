"""Parse raw feed responses into table rows.

Failed polls and malformed payloads produce no rows and never fail a job. Polls delivered more than once
are deduplicated. Well-formed payloads are parsed regardless of size or nesting depth, except that a
single entry larger than 128 MB raises an error.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count,
    expr,
    first,
    isnull,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
    transform,
    try_variant_get,
    when,
)

from moodtape.functions.html import html_to_text
from moodtape.functions.json import (
    allow_duplicate_keys,
    json_number,
    parse_json_object,
    json_string,
    parse_json_value,
)
from moodtape.functions.json_scan import may_be_object, scan_object_column
from moodtape.functions.times import (
    epoch_hour,
    format_plain_time,
    format_tick_time,
    from_epoch_hour,
    parse_iso_time,
    parse_plain_time,
    to_utc_clock,
)
from moodtape.operators.ranking import top_n_per_group
from moodtape.operators.skew import lookup_join, prefilter_if_large, exclude_seen_keys
from moodtape.operators.tuning import fits_broadcast, with_columns_evaluated_once
from moodtape.session import materialize
from moodtape.settings import NEUTRAL

# Location of the content in each feed's payload.
PRICE_PATH = "$.data.amount"
LIST_KEYS = {"news": "articles", "social": "statuses", "trends": "points"}

# Schema of each feed's list entries. Extra keys are ignored.
ENTRY_SCHEMAS = {
    "news": (
        "struct<source: struct<name: string>, title: string, author: string, description: string, "
        "url: string, publishedAt: string>"
    ),
    "social": (
        "struct<id: string, account: struct<username: string, display_name: string>, content: string, "
        "created_at: string, url: string, language: string, "
        "card: struct<url: string, title: string, description: string, provider_name: string>, "
        "tags: array<struct<name: string>>>"
    ),
    "trends": "struct<datetime: string, value: variant>",
}

PAYLOAD_SCHEMAS = {
    "price": "data struct<amount: variant>",
    **{feed: f"{key} array<{ENTRY_SCHEMAS[feed]}>" for feed, key in LIST_KEYS.items()},
}

FALLBACK_HOURS = 168


def _with_parsed_payloads(polls: DataFrame) -> DataFrame:
    """Parse each payload into a variant column ``document``, null for failed polls and malformed payloads.

    Only payloads that Spark's parser rejects go to the fallback parser. Their list entries are returned
    as JSON strings in ``detached`` instead of in the document.
    """
    allow_duplicate_keys(polls.sparkSession)
    succeeded = col("http_status") == 200
    parsed = with_columns_evaluated_once(
        polls, parsed=when(succeeded, parse_json_object("payload"))
    )
    needs_fallback = succeeded & isnull("parsed") & may_be_object("payload")
    flagged = with_columns_evaluated_once(
        parsed, refused=when(needs_fallback, col("payload"))
    )
    return with_columns_evaluated_once(
        flagged, scanned=scan_object_column("refused", "feed", PAYLOAD_SCHEMAS)
    ).select(
        *polls.columns,
        coalesce("parsed", parse_json_value(col("scanned.outline"))).alias("document"),
        coalesce("scanned.entries", array()).alias("detached"),
    )


def _extract_entries(feed: str) -> Column:
    """Extract the feed's entries as a typed array, or null if the document or its list is missing."""
    embedded = try_variant_get(
        "document", f"$.{LIST_KEYS[feed]}", f"array<{ENTRY_SCHEMAS[feed]}>"
    )
    detached = transform(
        "detached",
        lambda entry: try_variant_get(
            parse_json_value(entry), "$", ENTRY_SCHEMAS[feed]
        ),
    )
    return concat(embedded, detached)


def deduplicate_polls(polls: DataFrame, loaded: DataFrame | None = None) -> DataFrame:
    """Deduplicate polls by ``poll_id`` and exclude those already in ``loaded``."""
    deduplicated = polls.dropDuplicates(["poll_id"])
    return (
        deduplicated
        if loaded is None
        else exclude_seen_keys(deduplicated, loaded, "poll_id")
    )


def _filter_new_polls(
    polls: DataFrame, feed: str, loaded: DataFrame | None
) -> DataFrame:
    """Return a feed's successful polls that are not in ``loaded``, deduplicated.

    Most polls in a long history are already loaded, so new ids are found first and only their payloads are shuffled.
    """
    successful = polls.filter((col("feed") == feed) & (col("http_status") == 200))
    if loaded is None or fits_broadcast(successful):
        return deduplicate_polls(successful, loaded)
    new_ids = materialize(
        deduplicate_polls(successful.select("poll_id"), loaded), "new-polls"
    )
    return deduplicate_polls(prefilter_if_large(successful, new_ids)).join(
        new_ids, "poll_id", "left_semi"
    )


def price_rows(polls: DataFrame, loaded: DataFrame | None = None) -> DataFrame:
    """Return one tick per price poll that has an amount, timestamped with the fetch time."""
    amount = json_string(try_variant_get("document", PRICE_PATH, "variant"))
    return (
        _with_parsed_payloads(_filter_new_polls(polls, "price", loaded))
        .select(
            "poll_id",
            "asset",
            amount.alias("price"),
            format_tick_time("fetched_at").alias("polled_at"),
        )
        .filter("price != ''")
    )


def _explode_entries(
    polls: DataFrame, feed: str, loaded: DataFrame | None
) -> DataFrame:
    entry = posexplode(_extract_entries(feed)).alias("seq", "entry")
    return _with_parsed_payloads(_filter_new_polls(polls, feed, loaded)).select(
        "poll_id", "asset", "interval_end", entry
    )


def news_rows(polls: DataFrame, loaded: DataFrame | None = None) -> DataFrame:
    """Return one listing per news poll and URL, keeping the first article. Null URLs are treated as equal."""
    articles = _explode_entries(polls, "news", loaded).select(
        "poll_id", "seq", "asset", "interval_end", "entry.*"
    )
    return top_n_per_group(articles, ["poll_id", "url"], ["seq"], 1).select(
        "poll_id",
        "seq",
        "asset",
        col("source.name").alias("source"),
        "title",
        "author",
        "description",
        "url",
        format_plain_time(parse_iso_time("publishedAt")).alias("published_at"),
        format_plain_time("interval_end").alias("uploaded_at"),
    )


def _coalesce_to_empty(fields: Mapping[str, str]) -> list[Column]:
    return [
        expr(f"coalesce(entry.{path}, '') as {name}") for name, path in fields.items()
    ]


def post_rows(polls: DataFrame, loaded: DataFrame | None = None) -> DataFrame:
    """Flatten each social poll entry into a post, with plain-text content and ``''`` for missing strings."""
    return _explode_entries(polls, "social", loaded).select(
        "poll_id",
        "seq",
        "asset",
        *_coalesce_to_empty(
            {
                "id": "id",
                "author": "account.username",
                "author_display_name": "account.display_name",
            }
        ),
        html_to_text("entry.content").alias("content"),
        parse_iso_time("entry.created_at").alias("created_at"),
        *_coalesce_to_empty(
            {
                "url": "url",
                "lang": "language",
                "card_url": "card.url",
                "card_title": "card.title",
                "card_description": "card.description",
                "card_provider": "card.provider_name",
            }
        ),
        coalesce("entry.tags.name", array()).alias("tags"),
    )


def polled_interest(polls: DataFrame) -> DataFrame:
    """Return the search interest from each asset's latest trends poll.

    A valid poll yields its points (origin ``feed``), keeping the last entry per timestamp. Any other poll
    yields a week of neutral values ending at the fetch hour (origin ``fallback``). For a long history, the
    latest polls are first identified by time and id to avoid sorting older payloads.
    """
    trends = polls.filter("feed = 'trends'")
    latest_ids = trends.groupBy("asset").agg(
        F.max(struct("fetched_at", "poll_id")).alias("poll")
    )
    latest_polls = (
        prefilter_if_large(trends, latest_ids.select("poll.poll_id"))
        .groupBy("asset", "feed")
        .agg(
            F.max(struct("fetched_at", "poll_id", "http_status", "payload")).alias(
                "poll"
            )
        )
        .select("asset", "feed", "poll.*")
    )
    last_hour = epoch_hour("fetched_at")
    fallback_points = transform(
        sequence(last_hour - (FALLBACK_HOURS - 1), last_hour),
        lambda hour: _build_point_struct(
            from_epoch_hour(hour), lit(NEUTRAL), "fallback"
        ),
    )
    return _deduplicate_points(
        latest_polls, coalesce(_parse_trends_points(), fallback_points), ["asset"]
    )


def extract_trends_points(polls: DataFrame) -> DataFrame:
    """Return the points of every valid trends poll, with its ``poll_id`` and ``fetched_at``."""
    return _deduplicate_points(
        _filter_new_polls(polls, "trends", None),
        _parse_trends_points(),
        ["asset", "poll_id", "fetched_at"],
    )


def _build_point_struct(time: Column, interest: Column, origin: str) -> Column:
    return struct(
        to_utc_clock(time).alias("observed_at"),
        interest.alias("interest"),
        lit(origin).alias("origin"),
    )


def _parse_trends_points() -> Column:
    def parse_point(entry: Column) -> Column:
        return _build_point_struct(
            parse_plain_time(entry.datetime), json_number(entry.value), "feed"
        )

    return transform(_extract_entries("trends"), parse_point)


def _deduplicate_points(
    polls: DataFrame, points: Column, poll_key: list[str]
) -> DataFrame:
    """Keep the last point per poll and timestamp, dropping points whose timestamp can't be parsed."""
    return (
        _with_parsed_payloads(polls)
        .select(*poll_key, posexplode(points).alias("seq", "point"))
        .select(*poll_key, "seq", "point.*")
        .filter("observed_at is not null")
        .groupBy(*poll_key, "observed_at", "origin")
        .agg(max_by("interest", "seq").alias("interest"))
        .select(*poll_key, "observed_at", "interest", "origin")
    )


def refresh_interest(stored: DataFrame, polled: DataFrame) -> DataFrame:
    """Union the polled points with the stored rows (origin ``kept``) of assets that have no polled points."""
    retained = lookup_join(
        stored, polled.select("asset").distinct(), ["asset"], "left_anti"
    )
    return polled.unionByName(retained.withColumn("origin", lit("kept")))


def validate_polls(polls: DataFrame) -> DataFrame:
    """Return one row per poll with its ``verdict`` and its counts of ``deliveries`` and usable ``entries``.

    Polls are validated before aggregation and only bad polls keep their payload, so valid payloads are never shuffled.
    """
    amount = json_string(try_variant_get("document", PRICE_PATH, "variant"))
    entry_count = when(col("feed") == "price", (amount != "").cast("int"))
    for feed, key in LIST_KEYS.items():
        embedded_count = array_size(
            try_variant_get("document", f"$.{key}", "array<boolean>")
        )
        entry_count = entry_count.when(
            col("feed") == feed, embedded_count + array_size("detached")
        )

    verdict = expr("""case when http_status is null then 'no_response'
                when http_status = 429 then 'rate_limited'
                when http_status != 200 then 'http_error'
                when document is null then 'malformed'
                when size is null then 'no_content'
                when size = 0 then 'empty'
                else 'ok' end""")
    validated = (
        _with_parsed_payloads(polls)
        .withColumn("size", entry_count)
        .select(
            *polls.columns,
            verdict.alias("verdict"),
            coalesce("size", lit(0)).alias("entries"),
        )
        .withColumn("payload", when(is_bad_poll(), col("payload")))
    )
    first_values = [
        first(name).alias(name) for name in validated.columns if name != "poll_id"
    ]
    return validated.groupBy("poll_id").agg(
        *first_values, count("*").alias("deliveries")
    )


def is_bad_poll() -> Column:
    """Return whether a row from ``validate_polls`` should be quarantined."""
    return ~col("verdict").isin("ok", "empty")


def count_verdicts(verdicts: DataFrame) -> DataFrame:
    """Aggregate the output of ``validate_polls`` into counts per feed, asset and verdict."""
    return verdicts.groupBy("feed", "asset", "verdict").agg(
        count("*").alias("polls"),
        F.sum("deliveries").alias("deliveries"),
        F.sum("entries").alias("entries"),
    )
