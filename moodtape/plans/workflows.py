"""Scheduler entry points: the end-to-end pipeline run and the dashboard refresh."""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number, unix_seconds

from moodtape.functions.times import format_minute, run_label
from moodtape.operators import health
from moodtape.operators.comovement import with_trend_line
from moodtape.operators.fetching import FetchPolicy
from moodtape.operators.hourly import METRIC_COLUMNS
from moodtape.operators.inference import RateLimit
from moodtape.plans import ingest, market, remote, score, scrape
from moodtape.plans.health import publish_report, read_report_batches
from moodtape.plans.index import compute_weekly_index
from moodtape.session import run_concurrently, scratch_scope
from moodtape.settings import AS_OF, resolve_run_time
from moodtape.sources import tables
from moodtape.sources.model import BatchModel, Model
from moodtape.sources.warehouse import Warehouse
from moodtape.sources.web import FETCHERS, Fetcher

# Every run appends a part to these tables, so they need compaction.
GROWING_TABLES = (
    tables.PRICE_TICKS,
    tables.NEWS_ARTICLES,
    tables.SOCIAL_POSTS,
    tables.PAGE_CAPTURES,
    tables.URL_TEXT,
    tables.MODEL_REPLIES,
    tables.SCORING_OUTCOMES,
    tables.ARTICLE_SENTIMENTS,
    tables.RETRACTED_SENTIMENTS,
    tables.PROCESSING_METRICS,
)


def feeds_to_metrics_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: datetime | None = None,
    fetch_live: bool = False,
    politeness: FetchPolicy = FetchPolicy(),
    fetchers: Mapping[str, Fetcher] = FETCHERS,
    model: Model | BatchModel | None = None,
    rate_limit: RateLimit = RateLimit(),
) -> DataFrame:
    """Ingest the feeds, scrape and score the articles, then rebuild and return the hourly metrics table.

    Uses recorded pages unless ``fetch_live`` is set, and recorded model replies unless ``model`` is given.
    Each stage reads the output of the earlier ones. Rerunning with the same ``as_of`` and ``work_dir``
    is idempotent: completed stages are skipped and the resulting tables are the same.
    """
    store, as_of = Warehouse(spark, data_dir, work_dir), resolve_run_time(
        as_of, work_dir
    )

    def run_stage(name: str, job: Callable[..., DataFrame], **options: object) -> None:
        with scratch_scope(spark):
            store.once(
                run_label(name, as_of),
                partial(job, spark, data_dir, store.work.root, **options),
            )

    def process_articles() -> None:
        run_concurrently(
            spark,
            partial(run_stage, "news", ingest.news_ingest),
            partial(run_stage, "social", ingest.social_ingest),
        )
        for source in ("news", "social"):
            if fetch_live:
                fetch_options = {"politeness": politeness, "fetchers": fetchers}
                run_stage(
                    f"fetch-{source}",
                    remote.live_page_fetch,
                    source=source,
                    as_of=as_of,
                    **fetch_options,
                )
            run_stage(f"scrape-{source}", scrape.scrape_run, source=source, as_of=as_of)
        if model is None:
            run_stage("score", score.sentiment_scoring_run, as_of=as_of)
        else:
            run_stage(
                "score",
                remote.hosted_model_scoring,
                as_of=as_of,
                model=model,
                rate_limit=rate_limit,
            )

    ingest_prices = partial(run_stage, "prices", ingest.price_ingest)
    refresh_trends = partial(run_stage, "trends", ingest.trends_refresh)
    run_concurrently(spark, process_articles, ingest_prices, refresh_trends)
    run_stage("hourly", market.hourly_metrics_rebuild)
    for table in GROWING_TABLES:
        store.compact(table)
    return store.read(tables.HOURLY_METRICS).select(METRIC_COLUMNS)


def _build_market_overview(store: Warehouse, as_of: datetime) -> DataFrame:
    return with_trend_line(compute_weekly_index(store, as_of)).withColumns(
        {
            "hour_label": format_minute("hour_start"),
            "epoch_s": unix_seconds("hour_start"),
            "newest_rank": row_number().over(
                Window.partitionBy("asset").orderBy(desc("hour_start"))
            ),
        }
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Overwrite the dataset for each dashboard chart, and return the seven-day market overview."""
    store = Warehouse(spark, data_dir, work_dir)
    batches = read_report_batches(store)
    overview, *_ = run_concurrently(
        spark,
        lambda: store.replace(
            tables.DASHBOARD_OVERVIEW, _build_market_overview(store, as_of)
        ),
        lambda: store.replace(
            tables.DASHBOARD_INTEREST, store.read(tables.SEARCH_INTEREST)
        ),
        lambda: store.replace(
            tables.DASHBOARD_ERRORS, health.compute_error_distribution(batches)
        ),
        lambda: store.replace(
            tables.DASHBOARD_WORST_SOURCES,
            health.get_least_reliable_sources(
                health.compute_source_reliability(batches)
            ),
        ),
        lambda: publish_report(store),
    )
    return overview
