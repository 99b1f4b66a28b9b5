"""Jobs that extract article text from captured pages and maintain each domain's fetch strategy."""

from datetime import datetime
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from moodtape.functions.times import run_label
from moodtape.operators import scraping, texts
from moodtape.operators.frontier import build_url_frontier
from moodtape.operators.skew import lookup_join, exclude_seen_keys
from moodtape.plans.history import read_history_for_keys
from moodtape.plans.urls import get_frontier_urls
from moodtape.session import run_concurrently, materialize, materialized
from moodtape.settings import resolve_run_time
from moodtape.sources import tables
from moodtape.sources.warehouse import Warehouse


def scrape_plan(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the fetch strategies to try for each valid news URL, with their order."""
    store = Warehouse(spark, data_dir, work_dir)
    urls = build_url_frontier(store.read(tables.NEWS_ARTICLES).select("url"))
    return scraping.plan_tries(urls, store.read(tables.DOMAIN_STRATEGIES))


def capture_response_gate(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Flag whether each captured response is accepted, has content, and is retryable at the transport level."""
    return scraping.validate_responses(
        Warehouse(spark, data_dir, work_dir).read(tables.PAGE_CAPTURES)
    )


def article_text_extract(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Extract the article text from each captured page, removing scripts, menus and other boilerplate."""
    return scraping.extract_articles(
        Warehouse(spark, data_dir, work_dir).read(tables.PAGE_CAPTURES)
    )


def compute_scrape_outcomes(
    store: Warehouse, urls: DataFrame | None = None
) -> DataFrame:
    """Compute the scrape outcomes for ``urls`` (default: all captured URLs) using the currently stored strategies."""
    strategies = store.read(tables.DOMAIN_STRATEGIES)
    table = tables.PAGE_CAPTURES
    captures = (
        store.read(table)
        if urls is None
        else read_history_for_keys(store, table, urls.select("url"))
    )
    successful_tries = scraping.collect_successful_tries(
        scraping.prune_unreachable_bodies(captures, strategies), urls
    )
    return scraping.resolve_cascade(successful_tries, strategies)


def scrape_outcomes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the first strategy and attempt that yield usable article text for each captured URL."""
    return compute_scrape_outcomes(Warehouse(spark, data_dir, work_dir))


def _update_domain_strategies(
    store: Warehouse, outcomes: DataFrame, label: str | None = None
) -> DataFrame:
    """Write a batch's strategy changes to the change log, then rebuild the strategy table from that log.

    The log stores the table's read positions, so that records appended before a restart aren't overwritten unread.
    """
    table = tables.DOMAIN_STRATEGIES
    change_log = tables.STRATEGY_CHANGES
    positions = store.positions(table)
    changes = store.replace(
        change_log,
        scraping.strategy_changes(outcomes, store.read(table)),
        label,
        note=positions,
    )
    store.replace(
        table,
        scraping.build_next_strategy_table(changes),
        label,
        note=store.noted(change_log),
    )
    return changes


def domain_strategy_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Evict strategies that failed on the captured URLs, add those that succeeded, and return the action per domain."""
    store = Warehouse(spark, data_dir, work_dir)
    return _update_domain_strategies(store, compute_scrape_outcomes(store)).drop("seq")


def _store_batch(
    store: Warehouse,
    outcomes: DataFrame,
    label: str,
    existing_texts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write a batch's outcomes, texts and strategy updates; return the outcomes and the strategy changes.

    The outcomes are written first and everything else is derived from them, so a restart completes the
    same batch even if the text or strategy tables have since changed. URLs in ``existing_texts`` are
    excluded from the text append to avoid duplicates.
    """
    outcomes = store.replace(tables.SCRAPE_OUTCOMES, outcomes, label)
    new_outcomes = (
        outcomes
        if existing_texts is None
        else exclude_seen_keys(outcomes, existing_texts, "url")
    )
    _, changes = run_concurrently(
        store.spark,
        lambda: store.append(tables.URL_TEXT, texts.encode_texts(new_outcomes), label),
        lambda: _update_domain_strategies(store, outcomes, label),
    )
    return outcomes, changes


def _with_strategy(outcomes: DataFrame, changes: DataFrame, name: str) -> DataFrame:
    strategies = changes.select("domain", col("new_strategy").alias(name))
    return lookup_join(outcomes, strategies, ["domain"]).select(*outcomes.columns, name)


def scrape_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    source: str | None = None,
    as_of: datetime | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Scrape the URL frontier of a source (``news`` or ``social``), store the texts and update the strategies.

    Returns each URL's outcome with its domain's updated strategy in ``strategy_after``. A run is identified by
    its source and ``as_of``; rerunning it only completes the unfinished writes.
    """
    store = Warehouse(spark, data_dir, work_dir)
    as_of = resolve_run_time(as_of, work_dir)
    label = run_label(f"scrape-{source}", as_of)
    with materialized(
        get_frontier_urls(store, source, as_of, limit), "frontier"
    ) as urls:
        outcomes, changes = _store_batch(
            store, compute_scrape_outcomes(store, urls), label
        )
    return _with_strategy(outcomes.drop("known"), changes, "strategy_after")


def news_scrape_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: datetime | None = None,
) -> DataFrame:
    """Scrape newly listed news URLs, and return the rows appended to the text table."""
    return texts.encode_texts(
        scrape_run(spark, data_dir, work_dir, source="news", as_of=as_of)
    )


def social_scrape_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: datetime | None = None,
) -> DataFrame:
    """Scrape the links in recent English posts, and return each link's outcome and its domain's new strategy."""
    return scrape_run(spark, data_dir, work_dir, source="social", as_of=as_of)


def scrape_until_settled(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: datetime | None = None,
) -> DataFrame:
    """Iteratively scrape the captured URLs and relearn strategies until the results converge.

    This recovers URLs that failed under a stale strategy, and appends the texts missing from the table.
    Pages are parsed once for all passes. Each pass is persisted, and a restart with the same ``as_of``
    reuses the completed ones. At most four passes are needed: to evict, to relearn, to evict strategies
    that still fail, and to confirm convergence.
    """
    store = Warehouse(spark, data_dir, work_dir)
    as_of = resolve_run_time(as_of, work_dir)
    successful_tries = materialize(
        scraping.collect_successful_tries(store.read(tables.PAGE_CAPTURES)), "tries"
    )
    existing_texts = store.read(tables.URL_TEXT).filter(texts.is_scorable())
    pending_tries = successful_tries
    successes_by_pass = []
    for pass_number in count(1):
        outcomes = scraping.resolve_cascade(
            pending_tries, store.read(tables.DOMAIN_STRATEGIES)
        )
        outcomes, changes = _store_batch(
            store, outcomes, run_label(f"settle-{pass_number}", as_of), existing_texts
        )
        succeeded = outcomes.filter("success")
        failed = outcomes.filter("not success")
        if (
            succeeded.select("domain")
            .union(changes.filter("action != 'kept'").select("domain"))
            .isEmpty()
        ):
            break
        successes_by_pass.append(succeeded.withColumn("won_round", lit(pass_number)))
        pending_tries = successful_tries.join(failed, "url", "left_semi")

    all_outcomes = reduce(
        DataFrame.union,
        successes_by_pass,
        failed.withColumn("won_round", lit(None).cast("int")),
    )
    summary = all_outcomes.select(
        "url", "domain", "won_round", "scraping_method", "attempt"
    )
    return _with_strategy(summary, changes, "final_strategy")


def strategy_success_rates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each fetch strategy's success rate per domain, and flag the best strategy."""
    return scraping.compute_success_rates(
        Warehouse(spark, data_dir, work_dir).read(tables.PAGE_CAPTURES)
    )


def url_text_typed_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the string-typed scrape table into ``typed_text``, quarantine malformed rows, and report on every row."""
    store = Warehouse(spark, data_dir, work_dir)
    raw_texts = store.read(tables.URL_TEXT)
    typed, quarantined = run_concurrently(
        spark,
        lambda: store.replace(
            tables.TYPED_TEXT,
            texts.decode_texts(raw_texts.filter(texts.is_decodable())),
        ),
        lambda: store.replace(
            tables.QUARANTINED_TEXT, raw_texts.filter(~texts.is_decodable())
        ),
    )
    return (
        typed.withColumn("readable", lit(True))
        .unionByName(texts.decode_texts(quarantined))
        .drop("text")
    )
