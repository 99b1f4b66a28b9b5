"""Tests that every job with reference SQL matches DuckDB on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from moodtape.cli import discover_jobs
from tests.compare import assert_matches_sql


def get_reference_sql(job) -> str | None:
    sql_module = f"{job.__module__}_sql"
    return (
        getattr(import_module(sql_module), job.__name__.upper(), None)
        if find_spec(sql_module)
        else None
    )


JOBS = {name: job for name, job in discover_jobs().items() if get_reference_sql(job)}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    """Yield futures for the selected comparisons, run concurrently because each alone leaves most cores idle."""
    # Disable auto-broadcast so the edge-case tables, which have skewed keys, use the salted plans of full-size tables.
    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    setups = {
        "sample": (spark, sample_dir),
        "awkward": (no_broadcast_spark, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def compare(name: str, tables: str) -> None:
        session, data_dir = setups[tables]
        assert_matches_sql(
            JOBS[name](session, data_dir), data_dir, get_reference_sql(JOBS[name])
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(comparisons, name, tables):
    comparisons[name, tables].result()
