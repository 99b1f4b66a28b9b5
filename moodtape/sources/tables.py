"""Explicit schemas for all tables. Reads and writes never use schema inference."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql.types import StructType

from moodtape.settings import ASPECTS

# Tombstone column: in a keyed table, a row with this flag set deletes the row with the same key.
DELETED = "deleted"

# JSON parts store timestamps as ISO 8601 strings.
PART_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# Parquet sizes each row group's Bloom filter by its distinct keys, at five to ten bytes per key. Lookups probe
# thousands of keys at once, so the false positive rate must be very low. The row count limit keeps a row group
# within the capacity of the largest filter, which narrow rows would otherwise exceed.
_BLOOM_OPTIONS = {"enabled": "true", "candidates.number": "10", "fpp": "0.000001"}
_BLOOM_SIZING = {
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(2 << 20),
    "parquet.block.row.count.limit": "300000",
}


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    Upserts require a ``key``. Unbounded tables are partitioned by the UTC date of their ``dated_by`` column.
    All reads include the rows of the upstream ``fed_by`` table. For selective lookups, ``indexed_by`` names
    a column that gets a Bloom filter in each row group.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"
    fed_by: "Table | None" = None
    indexed_by: str | None = None

    @property
    def write_options(self) -> dict[str, str]:
        if not self.indexed_by:
            return PART_OPTIONS
        options = {
            f"parquet.bloom.filter.{name}#{self.indexed_by}": value
            for name, value in _BLOOM_OPTIONS.items()
        }
        return PART_OPTIONS | options | _BLOOM_SIZING

    @property
    def stored_ddl(self) -> str:
        return f"{self.ddl}, {DELETED} boolean" if self.key else self.ddl

    @cached_property
    def stored_types(self) -> dict[str, str]:
        return {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(self.stored_ddl)
        }

    @property
    def with_feeder(self) -> list["Table"]:
        return [self, self.fed_by] if self.fed_by else [self]

    def feeding(self, name: str) -> "Table":
        """Return a copy of this definition under a new name, with this table as its upstream."""
        return replace(self, name=name, fed_by=self)


ASPECT_SCORES = f"struct<{', '.join(f'{name}: struct<sentiment: double, relevant: boolean>' for name in ASPECTS)}>"
ERROR_LIST = "array<struct<error_type: string, count: bigint>>"
SOURCE_LIST = "array<struct<source: string, success_rate: double>>"

_HOUR = "asset string, hour_start timestamp"
_HOUR_METRICS = f"{_HOUR}, avg_sentiment double, price_sentiment double, article_count bigint, price double"
_BATCH_TOTALS = "total_articles bigint, successful_scrapes bigint, failed_scrapes bigint, avg_processing_time double"

# Raw responses from remote services.

FEED_POLLS = Table(
    "feed_polls",
    "poll_id bigint, feed string, asset string, interval_end timestamp, fetched_at timestamp, "
    "http_status int, payload string",
)
PAGE_CAPTURES = Table(
    "page_captures",
    "capture_id bigint, url string, strategy string, attempt int, status_code int, body string, "
    "captured_at timestamp, error string",
    dated_by="captured_at",
    indexed_by="url",
)
MODEL_REPLIES = Table(
    "model_replies",
    "call_id bigint, batch_id bigint, article_url string, asset string, called_at timestamp, "
    "elapsed_s double, model_version string, reply string, error_class string, error_message string",
    dated_by="called_at",
    indexed_by="article_url",
)

# Ingested data. poll_id, seq and origin are lineage columns and are optional in input files.
# The poll ingestion stream writes to separate tables so that it can run concurrently with the batch jobs.

STREAMED_TICKS = Table(
    "streamed_ticks",
    "poll_id bigint, asset string, price string, polled_at string",
    dated_by="polled_at",
)
STREAMED_LISTINGS = Table(
    "streamed_listings",
    "poll_id bigint, seq int, asset string, source string, title string, author string, "
    "description string, url string, published_at string, uploaded_at string",
    dated_by="uploaded_at",
)
STREAMED_POSTS = Table(
    "streamed_posts",
    "poll_id bigint, seq int, asset string, id string, author string, author_display_name string, "
    "content string, created_at timestamp, url string, lang string, card_url string, card_title string, "
    "card_description string, card_provider string, tags array<string>",
    dated_by="created_at",
)
PRICE_TICKS = STREAMED_TICKS.feeding("price_ticks")
NEWS_ARTICLES = STREAMED_LISTINGS.feeding("news_articles")
SOCIAL_POSTS = STREAMED_POSTS.feeding("social_posts")
SEARCH_INTEREST = Table(
    "search_interest",
    "asset string, observed_at timestamp_ntz, interest double, origin string",
)

INTEREST_HISTORY = Table(
    "interest_history",
    "asset string, observed_at timestamp_ntz, interest double, poll_id bigint, linked boolean",
)
POST_EXPORT = Table("post_export", SOCIAL_POSTS.ddl, format="json")
LOADED_POLLS = Table(
    "loaded_polls", "poll_id bigint, feed string, asset string, rows_written bigint"
)
QUARANTINED_POLLS = Table("quarantined_polls", f"{FEED_POLLS.ddl}, verdict string")
COMPACT_NEWS = Table(
    "compact_news",
    "asset string, url string, listings bigint, first_uploaded timestamp, last_uploaded timestamp, "
    "title_versions bigint, source string, title string, published_at string",
)
COMPACT_POSTS = Table(
    "compact_posts",
    "id string, copies bigint, versions bigint, assets array<string>, created_at timestamp, "
    "author string, content string",
)
POSTS_WITHOUT_ID = Table("posts_without_id", SOCIAL_POSTS.ddl)
TYPED_TICKS = Table(
    "typed_ticks",
    "asset string, price_text string, time_text string, tick_time timestamp, tick_date date, "
    "price double, copies bigint, verdict string",
    partition_by=("tick_date",),
)
QUARANTINED_TICKS = Table("quarantined_ticks", TYPED_TICKS.ddl)

# Scraping.

BLACKLISTED_URLS = Table("blacklisted_urls", "url string")
DOMAIN_STRATEGIES = Table(
    "domain_strategies", "seq bigint, domain string, strategies string"
)
URL_TEXT = Table(
    "url_text",
    "url string, text string, status_code string, success string, retry_count string, scraping_method string",
    indexed_by="url",
)

BACKFILL_QUEUE = Table(
    "backfill_queue", "url string, origin string, batch_no bigint, slot int"
)
URL_QUEUE = Table("url_queue", "url string, domain string")
INHERITED_QUEUE = Table("inherited_queue", "url string", indexed_by="url")
FETCH_PLAN = Table(
    "fetch_plan",
    "url string, site string, strategies array<string>, lanes int, first_capture_id bigint",
)
SCRAPE_OUTCOMES = Table(
    "scrape_outcomes",
    "url string, domain string, known boolean, success boolean, scraping_method string, attempt int, text string",
)
STRATEGY_CHANGES = Table(
    "strategy_changes",
    "domain string, action string, old_strategy string, new_strategy string, seq bigint",
)
CURRENT_STRATEGIES = Table(
    "current_strategies",
    "domain string, seq bigint, strategy string, records bigint",
    key=("domain",),
)
TYPED_TEXT = Table(
    "typed_text",
    "url string, text string, success boolean, status_code int, retry_count int, scraping_method string, "
    "text_chars bigint",
)
QUARANTINED_TEXT = Table("quarantined_text", URL_TEXT.ddl)

# Scoring.

ARTICLE_SENTIMENTS = Table(
    "article_sentiments",
    "article_url string, overall_sentiment double, confidence_score double, scored_at timestamp, "
    f"model_version string, sentiment_aspects {ASPECT_SCORES}, raw_analysis string, asset string",
    dated_by="scored_at",
    indexed_by="article_url",
)
PROCESSING_METRICS = Table(
    "processing_metrics",
    f"run_date date, {_BATCH_TOTALS}, errors {ERROR_LIST}, source_stats {SOURCE_LIST}",
)

# All rows removed by a purge. after_purge is the table version written by the previous purge.
RETRACTED_SENTIMENTS = Table(
    "retracted_sentiments", f"{ARTICLE_SENTIMENTS.ddl}, after_purge int"
)
# Change feed for streaming reads: each sentiment row appears on insert, and again with after_purge set on delete.
SENTIMENT_CHANGES = RETRACTED_SENTIMENTS.feeding(ARTICLE_SENTIMENTS.name)

BACKLOG_URLS = Table("backlog_urls", "article_url string, failed_before boolean")
BATCH_METRICS = Table("batch_metrics", f"batch_id bigint, {PROCESSING_METRICS.ddl}")
SCORING_REQUESTS = Table(
    "scoring_requests",
    "portion bigint, batch_id bigint, first_call_id bigint, article_url string, asset string, article_text string",
)
RETRY_QUEUE = Table(
    "retry_queue",
    f"{SCORING_REQUESTS.ddl}, was_invalid boolean, due_at timestamp, calls array<struct<{MODEL_REPLIES.ddl}>>",
)
SCORING_OUTCOMES = Table(
    "scoring_outcomes",
    "batch_id bigint, call_id bigint, success boolean, error_type string, tries int, elapsed_s double, "
    f"{ARTICLE_SENTIMENTS.ddl}",
    indexed_by="article_url",
)
DRAIN_QUEUE = Table("drain_queue", f"round_no int, {SCORING_OUTCOMES.ddl}")
ENRICHED_URLS = Table(
    "enriched_urls",
    "url string, state string, scraping_method string, error_type string, overall_sentiment double, "
    "confidence_score double",
    indexed_by="url",
)

# State for the stream of scoring runs. received_after is the sentiment table's version when a call arrived.

RECEIVED_CALLS = Table(
    "received_calls",
    f"{MODEL_REPLIES.ddl}, received_after int",
    indexed_by="article_url",
)
NEWEST_RUN = Table("newest_run", "batch_id bigint")
SENTIMENT_EDITS = Table(
    "sentiment_edits",
    f"{ARTICLE_SENTIMENTS.ddl}, withdrawn boolean, received_after int",
)

# Saved models.

_WEIGHTS = "target string, term string, weight double"

SENTIMENT_WEIGHTS = Table("sentiment_weights", _WEIGHTS)
RELEVANCE_WEIGHTS = Table("relevance_weights", _WEIGHTS)
DIRECTION_WEIGHTS = Table("direction_weights", _WEIGHTS)

# Metrics and reports.

HOURLY_METRICS = Table(
    "hourly_metrics",
    f"{_HOUR_METRICS}, failed_count bigint",
    key=("asset", "hour_start"),
    dated_by="hour_start",
)
LIVE_HOURLY_SENTIMENT = Table(
    "live_hourly_sentiment",
    f"{_HOUR}, article_count bigint, "
    + ", ".join(
        f"{name}_sentiment double, {name}_count bigint, {name}_sum double"
        for name in ("avg", *ASPECTS)
    ),
    key=("asset", "hour_start"),
    dated_by="hour_start",
)
LIVE_HOURLY_METRICS = Table(
    "live_hourly_metrics",
    f"{_HOUR_METRICS}, avg_count bigint, price_count bigint, avg_sum double, price_sum double, tick_time timestamp",
    key=("asset", "hour_start"),
    dated_by="hour_start",
)
DAILY_TALLIES = Table(
    "daily_tallies",
    f"run_date date, is_total boolean, error_type string, batches bigint, {_BATCH_TOTALS}, error_count bigint",
    key=("run_date", "is_total", "error_type"),
)
DAILY_HEALTH = Table(
    "daily_health",
    f"run_date date, batches bigint, {_BATCH_TOTALS}, top_error string, top_error_count bigint",
    key=("run_date",),
)
PROCESSING_REPORT = Table(
    "processing_report",
    f"run_date date, {_BATCH_TOTALS}, error_summary string, source_stats_summary string",
)
REACH_SKETCHES = Table(
    "reach_sketches",
    "asset string, post_date date, post_rows bigint, authors binary, links binary",
)
MARKET_REGIMES = Table(
    "market_regimes",
    "regime int, hours bigint, volatility_score double, momentum_score double, sentiment_score double, "
    "interest double, fear_greed double",
)

# Datasets for the dashboard charts, along with PROCESSING_REPORT.

DASHBOARD_OVERVIEW = Table(
    "dashboard_overview",
    f"{_HOUR}, hour_label string, epoch_s bigint, newest_rank int, avg_sentiment double, "
    "article_count bigint, price double, fitted_price double, fear_greed double",
)
DASHBOARD_INTEREST = Table(
    "dashboard_interest", "asset string, observed_at timestamp_ntz, interest double"
)
DASHBOARD_ERRORS = Table(
    "dashboard_errors", "error_type string, error_count bigint, dates_seen bigint"
)
DASHBOARD_WORST_SOURCES = Table(
    "dashboard_worst_sources",
    "place int, source string, success_percent double, tier string",
)
