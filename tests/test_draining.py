"""Tests for draining a backlog in which some articles fail repeatedly. The model calls are synthetic."""

from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import expr, row_number

from moodtape.operators import backlog
from moodtape.operators.ranking import with_running_total, with_group_row_number
from moodtape.plans.score import scoring_backlog_drain
from moodtape.plans.score_sql import SCORING_BACKLOG_DRAIN
from moodtape.sources import tables
from moodtape.sources.warehouse import Warehouse
from tests.builders import (
    SimulatedCrash,
    at,
    model_call,
    error,
    assign_ids,
    score,
    scraped,
    write_tables,
)
from tests.compare import assert_matches_sql, collect_rows


def test_group_row_number_handles_skewed_key_without_window(
    spark, no_broadcasts, capsys
):
    df = spark.range(6000, numPartitions=5).selectExpr(
        "if(id % 3 = 0, 0, id % 700) as key", "hash(id) as draw"
    )
    result_df = with_group_row_number(df, "key", ["draw"], "turn")
    result_df.explain()
    assert "Window" not in capsys.readouterr().out
    assert collect_rows(result_df) == collect_rows(
        df.select("*", row_number().over(Window.partitionBy("key").orderBy("draw")))
    )


def test_running_total_accumulates_across_range_buckets(spark):
    numbers = range(-70_000, 400_000, 997)
    df = spark.range(numbers.start, numbers.stop, numbers.step)
    result_df = with_running_total(df, "id", expr("pmod(id, 11) - 4"), "total")
    assert collect_rows(result_df) == list(
        zip(numbers, accumulate(number % 11 - 4 for number in numbers))
    )


@pytest.mark.parametrize("passes", [0, 1, 32, 33, 34, 64, 65, 66, 1_000_000])
def test_drain_steps_are_bounded_cover_each_pass_once_and_isolate_last_pass(passes):
    steps = list(backlog.iter_drain_steps(passes))
    assert [
        number for first, last in steps for number in range(first, last + 1)
    ] == list(range(1, passes + 1))
    assert all(
        first == last for first, last in steps[: backlog.SINGLE_PASSES] + steps[-1:]
    )
    assert len(steps) <= 48


def test_batched_passes_resumed_after_crash_match_single_passes(
    spark, tmp_path, monkeypatch, stop_before_writing
):
    calls = [error("never", "Crash", batch_id=number) for number in range(1, 6)]
    calls += [model_call("late", "{}", batch_id=number) for number in (2, 3, 4)] + [
        model_call("late", batch_id=5),
        model_call("easy"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        url_text=[scraped(url) for url in ("never", "late", "easy", "waiting")],
        article_sentiments=[score(at(), None, "late", model_version="failed")],
        model_replies=assign_ids("call_id", calls),
    )

    def run_drain(subdir: str) -> list[list[str]]:
        progress_df = scoring_backlog_drain(
            spark, data_dir, str(tmp_path / subdir), as_of=at(24)
        )
        assert_matches_sql(progress_df, data_dir, SCORING_BACKLOG_DRAIN)
        output_tables = [
            tables.SCORING_OUTCOMES,
            tables.ARTICLE_SENTIMENTS,
            tables.RETRACTED_SENTIMENTS,
        ]
        dfs = map(
            Warehouse(spark, data_dir, str(tmp_path / subdir)).read,
            [*output_tables, tables.PROCESSING_METRICS],
        )
        return [sorted(map(str, df.drop("after_purge").collect())) for df in dfs]

    expected = run_drain("single")
    monkeypatch.setattr(backlog, "SINGLE_PASSES", 1)
    assert (3, 4) in backlog.iter_drain_steps(5)
    stop_before_writing(tables.ARTICLE_SENTIMENTS, skip=5)
    with pytest.raises(SimulatedCrash):
        run_drain("together")
    assert run_drain("together") == expected
