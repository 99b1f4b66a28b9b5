"""Tests for batch inference in Spark tasks and per-request retry scheduling. Articles and replies are synthetic."""

import json
import math
import socket
import sys
import time
from collections import Counter
from datetime import timedelta
from email import message_from_string
from urllib.error import HTTPError, URLError

import pytest
from pyspark import cloudpickle

from moodtape.models import text
from moodtape.operators import inference, scoring
from moodtape.operators.inference import RateLimit
from moodtape.plans import learn, remote, score
from moodtape.sources import tables
from moodtape.sources.batching import iter_model_batches, score_batch
from moodtape.sources.model import (
    BatchModel,
    BlockedPromptException,
    ChatEndpoint,
    ResourceExhausted,
)
from moodtape.sources.warehouse import Warehouse
from tests import builders
from tests.builders import (
    GOOD_REPLY,
    SimulatedCrash,
    at,
    create_df,
    assign_ids,
    scraped,
    write_tables,
)
from tests.compare import assert_rows, collect_rows
from tests.test_remote import RequestLog, ScriptedModel

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_batches_respect_size_and_character_limits_without_truncating_prompts():
    model = BatchModel("v1", list, batch_size=3, batch_characters=10)
    batches = iter_model_batches(
        [{"prompt": "x" * length} for length in (1, 1, 1, 4, 6, 1, 50, 0)], model
    )
    assert [[len(request["prompt"]) for request in batch] for batch in batches] == [
        [1, 1, 1],
        [4, 6],
        [1],
        [50],
        [0],
    ]


def test_failed_batch_is_bisected_to_isolate_bad_prompts_and_every_call_is_throttled():
    def scorer(prompts: list[str]) -> list[str]:
        return [str(1 / int(prompt)) for prompt in prompts if prompt != "7"]

    throttle_calls = []
    calls = score_batch(scorer, list("01248127"), lambda: throttle_calls.append(1))
    results = [call.get("reply") or call["error_class"] for call in calls]
    assert results == [
        "ZeroDivisionError",
        "1.0",
        "0.5",
        "0.25",
        "0.125",
        "1.0",
        "0.5",
        "ValueError",
    ]
    assert len(throttle_calls) == 11


def test_exhausted_quota_fails_batch_after_one_call():
    def scorer(prompts: list[str]) -> list[str]:
        raise ResourceExhausted("Quota used up")

    throttle_calls = []
    assert [
        call["error_class"]
        for call in score_batch(scorer, ["a", "b"], lambda: throttle_calls.append(1))
    ] == ["ResourceExhausted"] * 2
    assert len(throttle_calls) == 1


def http_error(status: int, headers: str = "") -> HTTPError:
    return HTTPError(
        "https://model.test/chat", status, "", message_from_string(headers), None
    )


@pytest.mark.parametrize(
    ("error", "calls"),
    [
        (ConnectionRefusedError(), 1),
        (URLError(socket.gaierror()), 1),
        (http_error(401), 1),
        (http_error(503), 1),
        (http_error(413), 15),
        (URLError(BrokenPipeError()), 15),
        (TimeoutError(), 15),
    ],
)
def test_batch_is_bisected_only_if_prompts_may_have_caused_the_error(error, calls):
    def scorer(prompts: list[str]) -> list[str]:
        raise error

    throttle_calls = []
    failures = score_batch(scorer, list("abcdefgh"), lambda: throttle_calls.append(1))
    assert [call["error_class"] for call in failures] == [
        type(error).__name__
    ] * 8 and len(throttle_calls) == calls


def test_scorer_outputs_are_serialized_or_recorded_as_errors():
    replies = [{"a": 1}, None, "cut \ud83d", 0.5, {"a": object()}, KeyError()]
    calls = score_batch(lambda prompts: replies, [""] * len(replies), lambda: None)
    results = [call.get("error_class") or call["reply"] for call in calls]
    assert results == ['{"a": 1}', None, "cut ?", "TypeError", "TypeError", "KeyError"]


def test_batch_scorer_loads_once_per_task_and_uses_standard_retries(
    spark, tmp_path, work_dir
):
    log = RequestLog(tmp_path)

    def make_reply(article: str) -> object:
        if article in ("quota", "prose") and log.add(article) == 1:
            return ResourceExhausted("quota") if article == "quota" else "Some prose."
        return (
            BlockedPromptException("no")
            if article == "refuse"
            else json.loads(GOOD_REPLY)
        )

    def load():
        log.add("load")
        return lambda articles: log.add(f"batch of {len(articles)}") and list(
            map(make_reply, articles)
        )

    articles = [*(f"plain article {n}" for n in range(60)), "quota", "prose", "refuse"]
    data_dir = write_tables(
        tmp_path, url_text=[scraped(article, article) for article in articles]
    )
    model = BatchModel("batched", load, batch_size=16, prompted=False)
    limit = RateLimit(math.inf, 1, quota_wait_s=0)
    outcomes_df = remote.hosted_model_scoring(
        spark, data_dir, work_dir, as_of=at(24), model=model, rate_limit=limit
    )

    assert Counter(collect_rows(outcomes_df, "tries", "error_type")) == {
        (1, None): 60,
        (2, None): 2,
        (1, "blocked_content"): 1,
    }
    batch_counts = {"batch of 16": 3, "batch of 15": 1, "batch of 2": 1}
    assert log.counts() == {"load": 2, "quota": 2, "prose": 2, **batch_counts}
    store = Warehouse(spark, data_dir, work_dir)
    assert store.read(tables.MODEL_REPLIES).count() == 65
    assert collect_rows(store.read(tables.PROCESSING_METRICS), "total_articles") == [
        (3,),
        (30,),
        (30,),
    ]
    assert collect_rows(score.backlog_urls(store)) == [("refuse", True)]


def test_model_load_error_fails_job_without_recording_article_failures(
    spark, tmp_path, work_dir
):
    data_dir = write_tables(tmp_path, url_text=[scraped("a")])
    model = BatchModel("broken", lambda: 1 / 0)
    with pytest.raises(Exception, match="ZeroDivisionError"):
        remote.hosted_model_scoring(
            spark, data_dir, work_dir, as_of=at(24), model=model
        )
    assert not Warehouse(spark, data_dir, work_dir).exists(tables.MODEL_REPLIES)


def test_quota_error_does_not_block_other_articles(
    spark, tmp_path, work_dir, stop_after_writing
):
    scripts = {"a": "quota good", "b": "prose good", "c": "good c", "d": "good d"}
    data_dir = write_tables(
        tmp_path, url_text=[scraped(url, script) for url, script in scripts.items()]
    )
    model = ScriptedModel(RequestLog(tmp_path))
    limit = RateLimit(math.inf, 1, articles_per_task=2, quota_wait_s=3600)
    stop_after_writing(tables.RETRY_QUEUE, skip=1)
    with pytest.raises(SimulatedCrash):
        remote.hosted_model_scoring(
            spark, data_dir, work_dir, as_of=at(24), model=model, rate_limit=limit
        )

    store = Warehouse(spark, data_dir, work_dir)
    assert collect_rows(store.read(tables.ARTICLE_SENTIMENTS), "article_url") == [
        ("b",),
        ("c",),
        ("d",),
    ]
    ((url, due_at, called_at),) = collect_rows(
        store.read(tables.RETRY_QUEUE), "article_url", "due_at", "calls.called_at"
    )
    assert url == "a" and abs(due_at - called_at[0] - timedelta(hours=1)) < timedelta(
        seconds=5
    )


def test_selects_only_earliest_retries_when_no_request_is_due(spark):
    delays = {"first": 60, "close behind": 80, "later": 120, "much later": 3600}
    due_times = [
        (url, at() + timedelta(seconds=delay_s)) for url, delay_s in delays.items()
    ]
    queue_df = create_df(
        spark, "article_url string, due_at timestamp", [*due_times, ("new", None)]
    )

    def get_next_urls(pending_df, elapsed_s: int) -> set[str]:
        next_df = inference.get_next_due_requests(
            pending_df, at() + timedelta(seconds=elapsed_s), RateLimit(wave_span_s=30)
        )
        return {url for (url,) in collect_rows(next_df, "article_url")}

    assert get_next_urls(queue_df, 0) == {"new"}
    assert get_next_urls(queue_df, 60) == {"new", "first"}
    assert get_next_urls(queue_df.dropna(), 0) == {"first", "close behind"}
    assert get_next_urls(queue_df.limit(0), 0) == set()


def test_retry_delay_uses_retry_after_from_latest_call_within_bounds(
    spark, monkeypatch
):
    def fake_urlopen(request, timeout):
        raise http_error(429, "Retry-After: 300")

    monkeypatch.setattr("moodtape.sources.model.urlopen", fake_urlopen)
    with pytest.raises(ResourceExhausted) as exc_info:
        ChatEndpoint("https://model.test/chat", "v1")("prompt")
    messages = {
        "asked": [str(exc_info.value)],
        "asked earlier": [str(exc_info.value), "quota"],
        "silent": ["quota"],
        "too long": ["Quota exceeded. Please retry in 86400.5s."],
        "too short": ["quota; retry after 2 s"],
    }
    failure = {
        "reply": None,
        "error_class": "ResourceExhausted",
        "called_at": at(),
        "elapsed_s": 0.0,
    }
    calls = [
        builders.model_call(url) | failure | {"error_message": msg}
        for url in messages
        for msg in messages[url]
    ]
    calls_df = create_df(spark, tables.MODEL_REPLIES.ddl, assign_ids("call_id", calls))
    null_row = dict.fromkeys(tables.SCORING_REQUESTS.stored_types)
    queue_df = create_df(
        spark,
        tables.SCORING_REQUESTS.ddl,
        [null_row | {"article_url": url} for url in messages],
    )

    retries_df = inference.requeue_retries(
        queue_df,
        calls_df,
        scoring.compute_retry_progress(calls_df),
        RateLimit(longest_retry_after_s=900),
    )
    delays = dict(
        collect_rows(
            retries_df.selectExpr(
                "article_url", "double(due_at) - double(calls[0].called_at)"
            )
        )
    )
    assert delays == {
        "asked": 300,
        "asked earlier": 120,
        "silent": 60,
        "too long": 900,
        "too short": 60,
    }


def test_task_waits_until_each_request_is_due(spark, tmp_path):
    start = time.time() + 3
    requests_df = spark.range(2).selectExpr(
        "id as first_call_id",
        "1L as batch_id",
        "string(id) as article_url",
        "'coin' as asset",
        "'good ' || id as text",
    )
    queue_df = inference.init_request_queue(
        requests_df.withColumnRenamed("text", "article_text")
    )
    queue_df = queue_df.withColumn(
        "due_at", (start + 1 - queue_df.first_call_id).cast("timestamp")
    )
    model = BatchModel.of(ScriptedModel(RequestLog(tmp_path)))
    calls_df = inference.call_model(queue_df, model, RateLimit(math.inf, 1))
    (_, later), (_, earlier) = collect_rows(
        calls_df.selectExpr("call_id", "double(called_at)")
    )
    assert start - 0.01 <= earlier <= later and start + 0.99 <= later


def test_local_scores_match_model_predictions_and_are_excluded_from_training(
    spark, sample_dir, work_dir
):
    outcomes_df = learn.local_model_scoring(spark, sample_dir, work_dir, as_of=at(24))
    store = Warehouse(spark, sample_dir, work_dir)
    initial_store = Warehouse(spark, sample_dir)
    articles_df = store.read(tables.SCORING_REQUESTS).selectExpr(
        "article_url", "article_text as text"
    )
    sentiments = collect_rows(
        text.predict_sentiment(articles_df, store.read(tables.SENTIMENT_WEIGHTS))
    )
    assert len(sentiments) == score.backlog_urls(initial_store).count() > 0
    assert_rows(outcomes_df.select("article_url", "overall_sentiment"), sentiments)
    relevance_df = text.predict_relevance(
        articles_df, store.read(tables.RELEVANCE_WEIGHTS)
    ).filter("aspect = 'price'")
    expected = collect_rows(relevance_df.selectExpr("article_url", "probability > 0.5"))
    assert_rows(
        outcomes_df.select("article_url", "sentiment_aspects.price.relevant"), expected
    )

    assert score.backlog_urls(store).isEmpty()
    labelled_counts = [
        text.build_labelled_articles(
            warehouse.read(tables.URL_TEXT), warehouse.read(tables.ARTICLE_SENTIMENTS)
        ).count()
        for warehouse in (initial_store, store)
    ]
    assert labelled_counts[0] == labelled_counts[1]
