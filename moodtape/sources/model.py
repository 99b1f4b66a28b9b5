"""Single-prompt and batch scoring models. They are serialized and run on the executors."""

import json
import os
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol, Self
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from moodtape.sources.web import retry_after_s

# Matches error messages that report an exhausted quota.
QUOTA_MESSAGE = "RESOURCE_EXHAUSTED|(?i:quota)"

# Extracts the retry delay in seconds from a quota error message.
RETRY_AFTER_MESSAGE = r"(?i)retry (?:after|in) ([0-9]+(?:\.[0-9]+)?) ?s"

# A scorer's result for one prompt: text, a parsed JSON object, None, or the exception for that prompt.
Reply = str | Mapping | Exception | None
Scorer = Callable[[list[str]], Sequence[Reply]]


class BlockedPromptException(Exception):
    """The model rejected the prompt. The call is not retried because it would be rejected again."""


class ResourceExhausted(Exception):
    """The quota is temporarily exhausted. The retry policy detects this error by the word "quota" in its message.

    A hint such as "retry after 90 s" sets the retry delay. It is persisted with the call, so it survives a restart.
    """


class Model(Protocol):
    """A callable that returns a text response to a prompt, or raises."""

    version: str

    def __call__(self, prompt: str) -> str | None: ...


@dataclass(frozen=True)
class BatchModel:
    """A model that is expensive to initialize and scores prompts in batches.

    Only ``load`` is serialized to the executors. Each task calls it once to get a scorer, which returns one reply per
    prompt, in order. Batches are limited to ``batch_size`` prompts and ``batch_characters`` characters. If
    ``prompted`` is false, as for a classifier, the model receives the raw article texts.
    """

    version: str
    load: Callable[[], Scorer]
    batch_size: int = 32
    batch_characters: int = 1 << 20
    prompted: bool = True

    def __post_init__(self) -> None:
        if self.batch_size < 1:
            raise ValueError(f"batch size must be positive, not {self.batch_size}")

    @classmethod
    def of(cls, model: "Model | BatchModel") -> Self:
        """Return a batch model unchanged, or wrap a single-prompt model with a batch size of 1."""
        if isinstance(model, cls):
            return model
        return cls(
            model.version,
            lambda: lambda prompts: list(map(model, prompts)),
            batch_size=1,
        )


@dataclass(frozen=True)
class ChatEndpoint:
    """A client for a chat-completions HTTP endpoint, which most hosted and self-hosted models offer.

    ``token_variable`` names the environment variable that holds the access token on the executors,
    so that the token never appears in a query plan or a log.
    """

    url: str
    version: str
    token_variable: str | None = None
    timeout_s: float = 120.0

    def __call__(self, prompt: str) -> str | None:
        payload = {
            "model": self.version,
            "messages": [{"role": "user", "content": prompt}],
        }
        request = Request(
            self.url, json.dumps(payload).encode(), {"Content-Type": "application/json"}
        )
        if self.token_variable:
            request.add_unredirected_header(
                "Authorization", f"Bearer {os.environ[self.token_variable]}"
            )
        try:
            with urlopen(request, timeout=self.timeout_s) as response:
                choice = json.load(response)["choices"][0]
        except HTTPError as error:
            if error.code == 429:
                delay_s = retry_after_s(error.headers.get("Retry-After"))
                retry_hint = f"; retry after {delay_s:.1f} s" if delay_s else ""
                raise ResourceExhausted(
                    f"the endpoint's quota is used up{retry_hint}"
                ) from error
            raise
        if choice.get("finish_reason") == "content_filter":
            raise BlockedPromptException(
                "the endpoint's content filter held the prompt back"
            )
        return choice["message"]["content"]
