"""Tests for the corpus pipeline, running each stage on the output of the previous one."""

from collections import Counter
from random import Random

import numpy as np
import pytest

import corpus_pipeline
from moodtape import cli
from moodtape.llm import jobs
from moodtape.session import materialize
from tests.builders import SimulatedCrash
from tests.compare import collect_rows
from tests.llm import brute_force
from tests.llm.corpus import documents, make_edge_case_documents, prose

FOREIGN_LANGUAGE_DOC = (200, prose(Random(3), 60, "qu"), None, "s0")


@pytest.fixture(scope="module")
def results(spark):
    stage_dfs = [documents(spark, [*make_edge_case_documents(), FOREIGN_LANGUAGE_DOC])]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], ""), name))
    return stage_dfs


def count_id_text_pairs(docs) -> Counter:
    return Counter(collect_rows(docs, "doc_id", "text"))


def test_all_stages_except_last_preserve_schema(results):
    assert all(docs.dtypes == results[0].dtypes for docs in results[:-1])


def test_language_id_drops_foreign_and_letterless_documents_and_keeps_clean_ones(
    results,
):
    dropped_ids = {
        doc_id
        for doc_id, text in count_id_text_pairs(results[0])
        - count_id_text_pairs(results[1])
        if text is not None
    }
    assert {5, 6, 7, 200} <= dropped_ids <= {5, 6, 7, 8, 11, 200}
    assert results[1].filter("text is null").isEmpty()


def test_deduplication_keeps_one_document_per_group(results):
    dropped = count_id_text_pairs(results[1]) - count_id_text_pairs(results[2])
    assert Counter(doc_id for doc_id, _ in dropped.elements()) == {
        10: 2,
        12: 1,
        None: 1,
        3: 1,
    }


def test_source_mix_upsamples_documents_within_budget(results):
    before = count_id_text_pairs(results[2])
    after = count_id_text_pairs(results[3])
    word_counts = [
        sum(len(brute_force.words(text)) for _, text in docs.elements())
        for docs in (before, after)
    ]
    assert set(after) <= set(before) and max(after.values()) == 2
    assert word_counts[0] < word_counts[1] <= 1.5 * word_counts[0]


def test_every_mixed_row_is_packed(results, library_ids):
    expected = Counter()
    for doc_id, text in count_id_text_pairs(results[3]).elements():
        expected[doc_id] += len(library_ids(text)) + 1
    assert dict(collect_rows(results[4].groupBy("doc_id").sum("length"))) == expected


@pytest.mark.parametrize("has_rows", [True, False])
def test_end_to_end_run_matches_stage_by_stage_output(
    spark, tmp_path, results, has_rows
):
    results[0].filter(str(has_rows)).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == collect_rows(
        results[-1].filter(str(has_rows))
    )


def test_build_resumes_after_crash_and_outputs_token_ids_of_mixed_documents(
    spark, tmp_path, results, library_ids, monkeypatch
):
    def simulate_crash(*_):
        raise SimulatedCrash

    results[0].write.parquet(str(tmp_path / "documents.parquet"))
    paths = str(tmp_path), str(tmp_path / "out")
    monkeypatch.setattr(
        "moodtape.session._scratch_root", lambda _: str(tmp_path / "shared")
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(corpus_pipeline, "mix_documents", simulate_crash)
        corpus_pipeline.build_training_set(spark, *paths)

    monkeypatch.setattr(jobs, "language_prediction", simulate_crash)
    outputs = corpus_pipeline.build_training_set(spark, *paths)
    assert not list((tmp_path / "shared").iterdir())
    mixed = count_id_text_pairs(outputs["source_mix"])
    sequences = [
        np.frombuffer(ids, "<u4")
        for (ids,) in collect_rows(outputs["sequences"], "ids")
    ]
    expected = [
        token
        for _, text in mixed.elements()
        for token in (*library_ids(text), jobs.END_OF_DOCUMENT)
    ]
    assert mixed == count_id_text_pairs(results[3])
    assert sorted(np.concatenate(sequences).tolist()) == sorted(expected)
    assert max(map(len, sequences)) <= jobs.SEQUENCE_LENGTH
    assert len(sequences) == results[4].select("sequence_id").distinct().count()


def test_cli_runs_corpus_job(spark, tmp_path, results, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    results[0].write.parquet(str(tmp_path / "documents.parquet"))
    cli.main(
        ["document_languages", str(tmp_path), "--output", str(tmp_path / "out")], [jobs]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == results[0].count()
