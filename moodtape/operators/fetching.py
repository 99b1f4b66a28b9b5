"""Distributed page fetching with per-site rate limiting.

Each site's URLs are hashed into buckets (lanes), and each lane is processed by one task. Large sites get
more lanes to avoid task skew. The delay within a lane is multiplied by the site's lane count, so the
site still receives one request per configured interval.
"""

import math
import time
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    isnull,
    least,
    lit,
    row_number,
    size,
    when,
)

from moodtape.functions.times import in_utc
from moodtape.functions.urls import url_site
from moodtape.operators.ranking import top_n_per_group, with_new_ids
from moodtape.operators.remote import NOT_RECORDED, call_per_row
from moodtape.operators.scraping import (
    MAX_ATTEMPTS,
    PLAIN_HTTP,
    RETRYABLE_STATUSES,
    with_strategies,
)
from moodtape.operators.skew import lookup_join
from moodtape.operators.tuning import get_shuffle_partitions, materialize_for_size_stats
from moodtape.settings import STRATEGIES
from moodtape.sources.pacing import RateLimiter
from moodtape.sources.tables import PAGE_CAPTURES
from moodtape.sources.web import Fetcher, Response

MAX_TRIES = MAX_ATTEMPTS * len(STRATEGIES)
TRY_KEY = ["url", "strategy", "attempt"]


@dataclass(frozen=True)
class FetchPolicy:
    """Per-site request interval in seconds, and retry settings for transient errors on plain HTTP requests.

    A longer Retry-After from the site is honored. If it exceeds ``longest_retry_after_s``, the try is abandoned.
    """

    pause_s: float = 5.0
    transport_retries: int = 5
    first_backoff_s: float = 2.0
    urls_per_lane: int = 200
    longest_retry_after_s: float = 300.0


def fetch_plan(
    urls: DataFrame, records: DataFrame, captures: DataFrame, politeness: FetchPolicy
) -> DataFrame:
    """Return each URL with its site, the site's lane count, its strategies and a block of unused capture ids."""
    with_site = materialize_for_size_stats(urls, "frontier").withColumn(
        "site", url_site("url")
    )
    num_lanes = least(
        ceil(F.count("*") / politeness.urls_per_lane), lit(get_shuffle_partitions(urls))
    )
    with_lanes = lookup_join(
        with_site,
        with_site.groupBy("site").agg(num_lanes.cast("int").alias("lanes")),
        ["site"],
    )
    plan = with_strategies(with_lanes, records)
    return with_new_ids(
        plan, "url", captures.select("capture_id"), "first_capture_id", MAX_TRIES
    )


def build_requests_for_try(plan: DataFrame, try_index: int) -> DataFrame:
    """Build each planned URL's request for the zero-based ``try_index``.

    URLs that have exhausted their tries, or whose stored strategy is unknown, are skipped.
    """
    requests = plan.filter(size("strategies") * MAX_ATTEMPTS > try_index).selectExpr(
        f"first_capture_id + {try_index} as capture_id",
        "url",
        f"strategies[{try_index} % size(strategies)] as strategy",
        f"int({try_index} div size(strategies)) + 1 as attempt",
        "site",
        "lanes",
        "pmod(xxhash64(url), lanes) as lane",
    )
    return requests.filter(col("strategy").isin(*STRATEGIES))


def fetch(
    requests: DataFrame,
    count: int,
    fetchers: Mapping[str, Fetcher],
    politeness: FetchPolicy,
) -> DataFrame:
    """Send the ``count`` requests from ``build_requests_for_try`` and return one capture per request.

    Materialize the result before using it. A request that gets no response, or whose strategy has no
    fetcher, is captured with its ``error``.
    """

    def fetch_page(request: dict, limiter: RateLimiter) -> dict:
        lane_key = (request["site"], request["lane"])
        interval_s = politeness.pause_s * request["lanes"]
        max_retries = (
            politeness.transport_retries if request["strategy"] == PLAIN_HTTP else 0
        )
        response = Response(None, None)
        for backoff_s in (
            0.0,
            *(politeness.first_backoff_s * 2**retry for retry in range(max_retries)),
        ):
            time.sleep(response.retry_after_s)
            limiter.wait(
                lane_key,
                max(interval_s, backoff_s),
                first_after_s=politeness.pause_s * (request["lane"] + 1),
            )
            try:
                response, error = fetchers[request["strategy"]](request["url"]), None
            except Exception as exc:
                response, error = Response(None, None), exc
            is_transient = (
                isinstance(error, OSError) or response.status in RETRYABLE_STATUSES
            )
            if (
                not is_transient
                or response.retry_after_s > politeness.longest_retry_after_s
            ):
                break
        result = {
            "status_code": response.status,
            "body": response.body,
            "error": error and repr(error),
        }
        return {**request, **result, "captured_at": datetime.now(UTC)}

    # Runtime depends on wait time rather than data size, so the partition count isn't left to AQE.
    cores = requests.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        min(count, cores),
        min(
            math.ceil(count / politeness.urls_per_lane),
            get_shuffle_partitions(requests),
        ),
    )
    # Interleave each task's lanes so that it fetches from other sites during one site's delay.
    lane_position = row_number().over(Window.partitionBy("site", "lane").orderBy("url"))
    scheduled = (
        requests.repartition(num_tasks, "site", "lane")
        .withColumn("due", lane_position * col("lanes") + col("lane"))
        .sortWithinPartitions("due")
    )
    return call_per_row(scheduled, fetch_page, PAGE_CAPTURES.ddl)


def replay_captures(
    requests: DataFrame, recorded: DataFrame, now: datetime
) -> DataFrame:
    """Replay ``fetch`` using the latest ``recorded`` capture of each try. Unmatched requests fail at ``now``."""
    latest_captures = top_n_per_group(recorded, TRY_KEY, [desc("capture_id")], 1).drop(
        "capture_id"
    )
    error = when(isnull("place"), NOT_RECORDED).otherwise(col("error"))
    captured_at = coalesce("captured_at", lit(in_utc(now)))
    return requests.join(latest_captures, TRY_KEY, "left").withColumns(
        {"error": error, "captured_at": captured_at}
    )
