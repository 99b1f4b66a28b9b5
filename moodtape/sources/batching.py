"""Batching of a task's scoring requests, with per-request failure isolation."""

import json
import re
import socket
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import UTC, datetime
from urllib.error import HTTPError, URLError

from moodtape.sources.model import QUOTA_MESSAGE, BatchModel, Reply, Scorer

# HTTP statuses unrelated to the prompt: an invalid token or endpoint, or an overloaded or unavailable service.
_SERVICE_ERROR_CODES = (401, 404, 429, 502, 503)


def iter_model_batches(
    requests: Iterable[dict], model: BatchModel
) -> Iterator[list[dict]]:
    """Batch consecutive requests within the model's limits. An oversized ``prompt`` gets its own batch, untruncated."""
    batch, char_count = [], 0
    for request in requests:
        if batch and (
            len(batch) == model.batch_size
            or char_count + len(request["prompt"]) > model.batch_characters
        ):
            yield batch
            batch, char_count = [], 0
        batch.append(request)
        char_count += len(request["prompt"])
    if batch:
        yield batch


def score_batch(
    scorer: Scorer, prompts: list[str], throttle: Callable[[], None]
) -> list[dict]:
    """Return the timing and the reply or error for each prompt, splitting a call's duration evenly across its prompts.

    A failed batch is bisected recursively to isolate the failing prompts. It is not split if the quota is
    exhausted or the service is unavailable, since further calls would fail the same way.
    """
    throttle()
    called_at = datetime.now(UTC)
    start_time = time.monotonic()
    try:
        replies = list(scorer(prompts))
        if len(replies) != len(prompts):
            raise ValueError(
                f"the scorer gave {len(replies)} replies to {len(prompts)} prompts"
            )
    except Exception as error:
        if (mid := len(prompts) // 2) and not _is_service_error(error):
            left, right = (
                score_batch(scorer, half, throttle)
                for half in (prompts[:mid], prompts[mid:])
            )
            return left + right
        replies = [error] * len(prompts)
    timing = {
        "called_at": called_at,
        "elapsed_s": (time.monotonic() - start_time) / len(prompts),
    }
    return [timing | _reply_to_record(reply) for reply in replies]


def _is_service_error(error: Exception) -> bool:
    """Return whether the error is a service-level failure, unrelated to the batch's contents.

    Timeouts and dropped connections don't count: the batch may be too large or contain a bad prompt.
    """
    if re.search(QUOTA_MESSAGE, str(error)):
        return True
    if isinstance(error, HTTPError):
        return error.code in _SERVICE_ERROR_CODES
    cause = error.reason if isinstance(error, URLError) else error
    return isinstance(cause, ConnectionRefusedError | socket.gaierror)


def _reply_to_record(reply: Reply) -> dict:
    try:
        result = json.dumps(dict(reply)) if isinstance(reply, Mapping) else reply
    except (TypeError, ValueError) as error:
        result = error
    if isinstance(result, str | None):
        return {"reply": result and _sanitize_utf8(result)}
    error = (
        result
        if isinstance(result, Exception)
        else TypeError(f"a reply can't be a {type(result).__name__}")
    )
    return {
        "error_class": type(error).__name__,
        "error_message": _sanitize_utf8(str(error)),
    }


def _sanitize_utf8(text: str) -> str:
    """Replace unpaired surrogates, which a truncated reply may end with and which UTF-8 can't encode."""
    return text.encode(errors="replace").decode()
