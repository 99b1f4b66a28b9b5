"""Extract article texts from captured responses with a fallback cascade, and learn a strategy per domain.

A domain with a stored strategy uses only that one; other domains try all of ``STRATEGIES`` in order.
Both get up to ``MAX_ATTEMPTS`` attempts. Strategy updates take effect in the next batch, so the
URLs within a batch are independent of one another.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    get,
    length,
    lit,
    max_by,
    posexplode,
    row_number,
    sort_array,
    when,
)

from moodtape.functions.html import article_text
from moodtape.functions.text import strip
from moodtape.functions.urls import url_domain
from moodtape.operators.ranking import with_new_ids
from moodtape.operators.skew import lookup_join, prefilter_if_broadcastable
from moodtape.operators.tuning import fits_broadcast, repartition_small_input
from moodtape.settings import STRATEGIES

PLAIN_HTTP = STRATEGIES[0]
MAX_ATTEMPTS = 3

# A plain HTTP response must have more bytes than this; smaller ones are consent walls and stubs.
MIN_RESPONSE_BYTES = 1000

# Minimum length: exclusive for the stripped body, inclusive for the extracted article text.
MIN_CHARACTERS = 25

# HTTP status codes for which a retry may succeed.
RETRYABLE_STATUSES = (408, 409, 429, 500, 502, 503, 504, 520, 521, 522, 523, 524)


def _body_bytes() -> Column:
    return expr("cast(coalesce(octet_length(body), 0) as bigint)")


def _is_accepted() -> Column:
    """Check if a response is acceptable. Only plain HTTP has a meaningful status; other strategies just need a body."""
    is_full_page = col("status_code").eqNullSafe(200) & (
        _body_bytes() > MIN_RESPONSE_BYTES
    )
    has_body = col("strategy").isin(*STRATEGIES) & (_body_bytes() > 0)
    return when(col("strategy") == PLAIN_HTTP, is_full_page).otherwise(has_body)


def _has_content() -> Column:
    return _is_accepted() & (length(strip("body")) > MIN_CHARACTERS)


def validate_responses(captures: DataFrame) -> DataFrame:
    """Flag whether each captured response is accepted, has content and is retryable."""
    is_retryable = (col("strategy") == PLAIN_HTTP) & col("status_code").isin(
        *RETRYABLE_STATUSES
    )
    return captures.select(
        "capture_id",
        _body_bytes().alias("body_bytes"),
        _is_accepted().alias("accepted"),
        _has_content().alias("has_content"),
        is_retryable.eqNullSafe(True).alias("retryable"),
    )


def extract_articles(captures: DataFrame) -> DataFrame:
    """Extract the article text from each capture, whether or not it passes validation."""
    return repartition_small_input(captures).select(
        "capture_id", article_text("body").alias("text")
    )


def extract_valid_texts(captures: DataFrame) -> DataFrame:
    """Replace each capture's ``body`` with the extracted article ``text``, or null if validation fails.

    Only valid bodies are parsed, and no body is passed downstream.
    """
    # Filtering a one-element array references the extraction once, and lets Spark prune it when only URLs are needed.
    valid_texts = F.filter(
        array(article_text("body")), lambda text: length(text) >= MIN_CHARACTERS
    )
    return (
        repartition_small_input(captures)
        .withColumn("text", when(_has_content(), get(valid_texts, 0)))
        .drop("body")
    )


def collect_successful_tries(
    captures: DataFrame, urls: DataFrame | None = None
) -> DataFrame:
    """Return each URL with its domain and ``passes``: the first successful try per strategy, in cascade order.

    Covers the distinct ``urls`` if given, even those without captures, and otherwise every captured URL.
    Duplicate captures of a try resolve to the latest. However many captures a URL has, they are partially
    aggregated into a fixed number of text fields before the only shuffle, so bodies are never shuffled.
    """
    if urls is None:
        tries = extract_valid_texts(captures).withColumn("wanted", lit(True))
    else:
        tries = extract_valid_texts(prefilter_if_broadcastable(captures, urls, ["url"]))
        tries = tries.unionByName(
            urls.selectExpr("url", "true as wanted"), allowMissingColumns=True
        )

    def build_try_struct(try_order: int, strategy: str, attempt: int) -> str:
        text = f"max_by(text, capture_id) filter (where strategy = '{strategy}' and attempt = {attempt})"
        return f"struct({attempt} as attempt, {try_order} as try_order, '{strategy}' as strategy, {text} as text)"

    def get_first_success(try_order: int, strategy: str) -> Column:
        structs = ", ".join(
            build_try_struct(try_order, strategy, attempt)
            for attempt in range(1, MAX_ATTEMPTS + 1)
        )
        return expr(f"get(filter(array({structs}), try -> try.text is not null), 0)")

    successes = array_compact(
        array(*(get_first_success(*entry) for entry in enumerate(STRATEGIES, 1)))
    )
    per_url = tries.groupBy("url").agg(
        sort_array(successes).alias("passes"), bool_or("wanted").alias("wanted")
    )
    return per_url.filter("wanted").select(
        "url", url_domain("url").alias("domain"), "passes"
    )


def current_strategies(strategy_records: DataFrame) -> DataFrame:
    """Return each domain's latest strategy, even if null or unknown. Also supports streaming DataFrames."""
    return strategy_records.groupBy("domain").agg(
        F.max("seq").alias("seq"),
        max_by("strategies", "seq").alias("strategy"),
        count("*").alias("records"),
    )


def _get_stored_strategies(strategy_records: DataFrame) -> DataFrame:
    return current_strategies(strategy_records).select(
        "domain", array("strategy").alias("strategies")
    )


def with_strategies(urls: DataFrame, strategy_records: DataFrame) -> DataFrame:
    """Add ``known`` (whether the row's domain has a stored strategy) and the domain's allowed ``strategies``."""
    return lookup_join(
        urls, _get_stored_strategies(strategy_records), ["domain"]
    ).select(
        *urls.columns,
        col("strategies").isNotNull().alias("known"),
        coalesce("strategies", lit(list(STRATEGIES))).alias("strategies"),
    )


def prune_unreachable_bodies(
    captures: DataFrame, strategy_records: DataFrame
) -> DataFrame:
    """Null out the bodies of tries that the stored strategies rule out, to avoid parsing them.

    The saving doesn't justify shuffling bodies, so this only applies if the strategies can be broadcast.
    """
    if not fits_broadcast(_get_stored_strategies(strategy_records)):
        return captures
    planned = with_strategies(
        repartition_small_input(captures).withColumn("domain", url_domain("url")),
        strategy_records,
    )
    is_reachable = expr(
        f"array_contains(strategies, strategy) and attempt <= {MAX_ATTEMPTS}"
    )
    return planned.withColumn("body", when(is_reachable, col("body"))).select(
        captures.columns
    )


def plan_tries(urls: DataFrame, strategy_records: DataFrame) -> DataFrame:
    """Return one row per URL and strategy to try, with a 1-based ``try_order``."""
    return (
        with_strategies(urls, strategy_records)
        .select(
            "url",
            "domain",
            "known",
            posexplode("strategies").alias("position", "strategy"),
        )
        .select(
            "url",
            (col("position") + 1).alias("try_order"),
            "domain",
            "known",
            "strategy",
        )
    )


def resolve_cascade(tries: DataFrame, strategy_records: DataFrame) -> DataFrame:
    """Resolve each row of ``collect_successful_tries`` to its first success with a strategy allowed for its domain."""
    first_success = expr(
        "get(filter(passes, try -> array_contains(strategies, try.strategy)), 0)"
    )
    return (
        with_strategies(tries, strategy_records)
        .withColumn("winner", first_success)
        .selectExpr(
            "url",
            "domain",
            "known",
            "winner is not null as success",
            "winner.strategy as scraping_method",
            "winner.attempt",
            "winner.text",
        )
    )


def strategy_changes(outcomes: DataFrame, strategy_records: DataFrame) -> DataFrame:
    """Compute the strategy change for each stored or newly learned domain from a batch of outcomes.

    A stored domain is ``evicted`` if any of its URLs failed on the first attempt, and otherwise ``kept``.
    Any other domain with a success is ``learned``, using the method of its last successful URL in sort order.
    ``seq`` comes from the domain's current record.
    """
    domain_results = outcomes.groupBy("domain").agg(
        bool_or(~col("attempt").eqNullSafe(1)).alias("missed"),
        max_by("scraping_method", when(col("success"), col("url"))).alias("worked"),
    )
    return (
        current_strategies(strategy_records)
        .join(domain_results, "domain", "full")
        .filter("seq is not null or worked is not null")
        .selectExpr(
            "domain",
            "case when seq is null then 'learned' when missed then 'evicted' else 'kept' end as action",
            "strategy as old_strategy",
            "case action when 'learned' then worked when 'kept' then strategy end as new_strategy",
            "seq",
        )
    )


def build_next_strategy_table(changes: DataFrame) -> DataFrame:
    """Retain each kept domain's current record and add one per learned domain, numbered after all existing records."""
    records = changes.withColumnRenamed("new_strategy", "strategies")
    learned = with_new_ids(
        records.filter("action = 'learned'"), "domain", changes.select("seq"), "seq"
    )
    return (
        records.filter("action = 'kept'")
        .unionByName(learned)
        .select("seq", "domain", "strategies")
    )


def compute_success_rates(captures: DataFrame) -> DataFrame:
    """Compute success rates per domain and strategy, and flag each domain's best. Ties go to the earlier strategy."""
    rates = (
        extract_valid_texts(captures)
        .groupBy(url_domain("url").alias("domain"), "strategy")
        .agg(
            count("*").alias("tries"),
            count_distinct("url").alias("urls"),
            count("text").alias("passes"),
        )
        .withColumn("success_rate", col("passes") / col("tries"))
    )
    try_order = array_position(lit(list(STRATEGIES)), col("strategy"))
    rank = row_number().over(
        Window.partitionBy("domain").orderBy(desc("success_rate"), try_order)
    )
    return rates.withColumn("is_best", (rank == 1) & (col("passes") > 0))
