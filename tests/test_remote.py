"""Tests for web fetching and hosted model scoring. Sites, responses and the token are fake; no network is used."""

import io
import json
import sys
from collections import Counter
from dataclasses import dataclass
from email import message_from_string
from pathlib import Path
from urllib.error import HTTPError
from urllib.response import addinfourl
from uuid import uuid4

import pytest
from pyspark import cloudpickle
from moodtape.plans.score_sql import SCORING_BACKLOG, SENTIMENT_SCORING_RUN
from moodtape.settings import STRATEGIES
from moodtape.sources import model, tables, web
from tests.builders import (
    GOOD_REPLY,
    at,
    model_call,
    capture,
    listing,
    assign_ids,
    page,
    poll,
    post,
    score,
    scraped,
    strategy,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class RequestLog:
    """Counts requests across worker processes by writing one file per request."""

    folder: Path

    def add(self, request: str) -> int:
        (self.folder / f"{uuid4()}.request").write_text(request)
        return self.counts()[request]

    def counts(self) -> Counter:
        return Counter(file.read_text() for file in self.folder.glob("*.request"))


def make_fake_fetchers(log: RequestLog) -> dict[str, web.Fetcher]:
    def fake_fetch(name: str, url: str) -> web.Response:
        attempt = log.add(f"{name} {url}")
        if "down" in url:
            raise TimeoutError("timed out")
        if "busy" in url and attempt < 3:
            return web.Response(503, "later")
        needs_browser = "app" in url and name != "selenium"
        return web.Response(
            200, page("" if needs_browser else f"good news from {url} today")
        )

    return {name: lambda url, name=name: fake_fetch(name, url) for name in STRATEGIES}


@dataclass
class ScriptedModel:
    """Fake model where the nth word of an article determines the outcome of the nth call for that article."""

    log: RequestLog
    version = "scripted"

    def __call__(self, prompt: str) -> str:
        script = prompt.splitlines()[-1]
        call_count = self.log.add(script)
        assert ("invalid" in prompt) == ("prose" in script.split()[: call_count - 1])
        step = script.split()[call_count - 1]
        if step in ("quota", "refuse"):
            raise (
                model.ResourceExhausted("quota")
                if step == "quota"
                else model.BlockedPromptException("no")
            )
        return GOOD_REPLY if step == "good" else "Some prose."


def mock_urlopen(
    monkeypatch, module, status: int, body: bytes, content_type: str = "text/html"
) -> list:
    """Patch the module's ``urlopen`` with a fixed response and return the list that records its requests."""
    requests = []
    headers = message_from_string(f"Content-Type: {content_type}")

    def urlopen(request, timeout):
        requests.append(request)
        if status >= 400:
            raise HTTPError(request.full_url, status, "", headers, io.BytesIO(body))
        return addinfourl(io.BytesIO(body), headers, request.full_url, status)

    monkeypatch.setattr(module, "urlopen", urlopen)
    return requests


@pytest.mark.parametrize(
    "status, charset, body",
    [(200, "latin-1", b"\xe9"), (404, "nonsense", "é".encode())],
)
def test_fetch_plain_decodes_success_and_error_responses(
    monkeypatch, status, charset, body
):
    requests = mock_urlopen(
        monkeypatch, web, status, body, f"text/html; charset={charset}"
    )
    assert web.fetch_plain("https://a.test/ü x%20?q=1#top") == (status, "é", 0)
    assert requests[0].full_url == "https://a.test/%C3%BC%20x%20?q=1"


@pytest.mark.parametrize(
    "header", [None, "", "soon", "-5", "Wed, 21 Oct 2015 07:28:00 GMT"]
)
def test_retry_after_is_zero_for_invalid_or_past_values(header):
    assert (
        web.retry_after_s(header)
        == 0
        < web.retry_after_s("Fri, 01 Jan 2999 00:00:00 GMT")
    )


def test_fetch_plain_rejects_non_http_urls():
    with pytest.raises(ValueError, match="not a web address"):
        web.fetch_plain("file://host/some/file")


def test_chat_endpoint_builds_request_and_maps_errors(monkeypatch):
    monkeypatch.setenv("MADE_UP_TOKEN", "not-a-real-token")
    endpoint = model.ChatEndpoint("https://model.test/chat", "v1", "MADE_UP_TOKEN")

    requests = mock_urlopen(
        monkeypatch, model, 200, b'{"choices": [{"message": {"content": "reply"}}]}'
    )
    assert endpoint("prompt") == "reply"
    assert json.loads(requests[0].data) == {
        "model": "v1",
        "messages": [{"role": "user", "content": "prompt"}],
    }
    assert requests[0].get_header("Authorization") == "Bearer not-a-real-token"

    mock_urlopen(
        monkeypatch, model, 200, b'{"choices": [{"finish_reason": "content_filter"}]}'
    )
    with pytest.raises(model.BlockedPromptException):
        endpoint("prompt")
    mock_urlopen(monkeypatch, model, 429, b"")
    with pytest.raises(model.ResourceExhausted, match="quota"):
        endpoint("prompt")
