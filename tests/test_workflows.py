"""Tests for the end-to-end pipeline, dashboard and CLI."""

from pathlib import Path

import pytest

from moodtape import cli
from moodtape.sources import tables
from moodtape.sources.model import ChatEndpoint
from tests.builders import at

CHAIN_TABLES = [
    tables.PRICE_TICKS,
    tables.NEWS_ARTICLES,
    tables.SOCIAL_POSTS,
    tables.SEARCH_INTEREST,
    tables.URL_TEXT,
    tables.DOMAIN_STRATEGIES,
    tables.ARTICLE_SENTIMENTS,
    tables.PROCESSING_METRICS,
    tables.HOURLY_METRICS,
]


def test_cli_options_match_job_signature():
    _, options = cli.parse_command(
        "scrape_run in out --source news --as-of 2024-01-30 --limit 101".split()
    )
    assert options == {"source": "news", "as_of": at(), "limit": 101}

    command = "hosted_model_scoring in --model-url https://model.test --model-version v2 --rate-limit-workers 9"
    with pytest.raises(SystemExit):
        cli.parse_command(command.split())
    _, options = cli.parse_command([*command.split(), "--as-of", "now"])
    assert (
        options["model"] == ChatEndpoint("https://model.test", "v2")
        and options["rate_limit"].workers == 9
    )


def test_readme_lists_all_jobs():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [name for name in cli.discover_jobs() if f"`{name}`" not in readme] == []
