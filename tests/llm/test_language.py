"""Tests for character models (against a brute-force reference) and language identification (held-out accuracy)."""

import math
import zlib
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from moodtape.llm import jobs
from moodtape.llm.kneser_ney import (
    CODE_POINTS,
    CharacterModel,
    Windows,
    character_bits,
    cross_entropies,
)
from moodtape.llm.language import LanguageIdentifier
from tests.builders import evaluate
from tests.compare import collect_rows, collect_sql_rows
from tests.llm import brute_force
from tests.llm.corpus import documents, make_edge_case_documents, prose

TRAINING_TEXTS = ["banana bandana", "an änanas", "nab"]
SHORT_AND_LONG = [(300, "ka"), (10_000, "мы")]


def test_cross_entropy_matches_brute_force():
    model = CharacterModel.fit(Windows.of(pa.array(TRAINING_TEXTS), 3))
    reference_prob = brute_force.kneser_ney(TRAINING_TEXTS, 3)
    texts = {"banana": "banana", "X\tÄna 7": "x äna 0", "": "", None: ""}
    entropies, lengths = cross_entropies([model], Windows.of(pa.array(list(texts)), 3))
    for normalized, entropy, length in zip(
        texts.values(), entropies[0], lengths, strict=True
    ):
        bits = [
            -math.log2(reference_prob(f"  {normalized} "[start : start + 3]))
            for start in range(len(normalized) + 1)
        ]
        assert (entropy, length) == pytest.approx((np.mean(bits), len(bits)))


@pytest.mark.parametrize("context", ["an", "xn", "xx"])
def test_probabilities_sum_to_one(context):
    model = CharacterModel.fit(Windows.of(pa.array(TRAINING_TEXTS), 3))
    alphabet = sorted(set("".join(TRAINING_TEXTS)))
    windows = np.array(
        [list(map(ord, context + character)) for character in [*alphabet, "?"]],
        np.uint32,
    )
    *seen_probs, unseen_prob = np.exp2(-character_bits([model], windows)[0])
    assert sum(seen_probs) + unseen_prob * (
        CODE_POINTS - len(alphabet)
    ) == pytest.approx(1)


@pytest.fixture(scope="module")
def identifier(spark):
    rng = Random(7)
    rows = [
        (0, prose(rng, 80, lang), lang, "s")
        for lang in ("ka", "lö", "мы")
        for _ in range(30)
    ]
    return LanguageIdentifier.fit(documents(spark, rows))


def test_identifies_unseen_texts_and_rejects_unknown_languages(spark, identifier):
    rng = Random(8)
    languages = ["ka", "lö", "мы", "qu"] * 25
    predictions = evaluate(
        spark, identifier.predict("value"), [prose(rng, 8, lang) for lang in languages]
    )
    for lang, (predicted, score, _, rejected) in zip(languages, predictions):
        assert (
            (rejected and score < 0.1)
            if lang == "qu"
            else (predicted == lang and not rejected and score > 0.9)
        )


def test_prediction_uses_full_text_and_is_undetermined_without_letters(
    spark, identifier
):
    rng = Random(9)
    texts = [
        prose(rng, 2000, "мы") + f" {prose(rng, 2000, 'ka')}" * 300,
        None,
        "",
        "12 + ½ = 🙂",
    ]
    (lang, *_), *others = evaluate(spark, identifier.predict("value"), texts)
    assert lang == "ka" and others == [("und", 0.0, None, True)] * 3


def test_rejects_mixed_text_only_if_mostly_in_unknown_language(spark, identifier):
    rng = Random(10)
    mixes = [("ka", "lö", "мы"), ("ka", "qu", "ka"), ("qu", "ka", "qu")]
    texts = [" ".join(prose(rng, 100, lang) for lang in mix) for mix in mixes]
    assert [
        rejected for *_, rejected in evaluate(spark, identifier.predict("value"), texts)
    ] == [False, False, True]


def test_prediction_ignores_symbols_keys_emails_and_urls(spark, identifier):
    words = prose(Random(13), 8)
    # The key, email address, URL and symbol noise are synthetic test data.
    noise = "key=3fa9c0de77b1 someone@mail.example https://site.example/page"
    texts = [words, words.replace(" ", "!! $$$ "), f"{words} {noise}", noise]
    clean, with_symbols, with_noise, only_noise = evaluate(
        spark, identifier.predict("value"), texts
    )
    assert clean == with_symbols == with_noise and not clean[-1] and only_noise[-1]


def test_rejects_language_only_quoted_in_training_texts(spark):
    rng = Random(11)
    texts = [
        prose(rng, 200) + (f" {prose(rng, 100, 'qu')}" if i % 20 == 0 else "")
        for i in range(100)
    ]
    model = LanguageIdentifier.fit(
        documents(spark, [(0, text, "ka", "s") for text in texts])
    )
    predictions = evaluate(
        spark,
        model.predict("value"),
        [prose(rng, 80, lang) for lang in ["ka", "qu"] * 20],
    )
    assert [rejected for *_, rejected in predictions] == [False, True] * 20


def test_learns_full_texts_in_rare_script_or_dialect_but_not_random_letters(spark):
    rng = Random(14)

    def generate_text(kind: str) -> str:
        return (
            "".join(rng.choices(ascii_lowercase + "    ", k=600))
            if kind == "junk"
            else prose(rng, 120, kind)
        )

    kinds = ["ka"] * 380 + ["мы", "qu", "junk"] * 10
    model = LanguageIdentifier.fit(
        documents(spark, [(0, generate_text(kind), "ka", "s") for kind in kinds])
    )
    predictions = evaluate(
        spark,
        model.predict("value"),
        list(map(generate_text, ["ka", "мы", "qu", "junk", "lö"] * 10)),
    )
    assert [rejected for *_, rejected in predictions] == [
        False,
        False,
        False,
        True,
        True,
    ] * 10
    assert all(
        lang == "ka" and (rejected or score > 0.9)
        for lang, score, _, rejected in predictions
    )


def test_learns_language_from_chunks_when_all_its_texts_exceed_sample_size(spark):
    rng = Random(15)
    docs = documents(
        spark,
        [
            (n, prose(rng, *spec), spec[1], "s")
            for n in range(3)
            for spec in SHORT_AND_LONG
        ],
    )
    prediction = LanguageIdentifier.fit(docs, bytes_per_language=20_000).predict("text")
    assert set(
        collect_rows(
            docs.select(prediction["lang"] == docs.lang, prediction["rejected"])
        )
    ) == {(True, False)}


def test_predicts_language_with_lowest_brute_force_cross_entropy(spark):
    training_texts = {"a": "banana bandana", "b": "an änanas nab", "c": "dab bad abba"}
    docs = documents(
        spark, [(0, text, lang, "s") for lang, text in training_texts.items()]
    )
    model = LanguageIdentifier.fit(docs, order=3)
    reference_models = {
        lang: brute_force.kneser_ney([text], 3) for lang, text in training_texts.items()
    }
    rng = Random(16)
    texts = [
        "".join(rng.choices("abndsä", k=rng.randint(1, 250))) for _ in range(40)
    ] + list(training_texts.values())
    for text, (lang, _, entropy, _) in zip(
        texts, evaluate(spark, model.predict("value"), texts)
    ):
        windows = [f"  {text} "[start : start + 3] for start in range(len(text) + 1)]
        best = min(
            (-np.mean(np.log2(list(map(prob_fn, windows)))), name)
            for name, prob_fn in reference_models.items()
        )
        assert (entropy, lang) == (pytest.approx(best[0]), best[1])


def test_near_duplicate_training_texts_do_not_cause_false_rejections(spark):
    rng = Random(12)
    original = prose(rng, 200)
    texts = [f"{prose(rng, 3)} {original}" for _ in range(300)] + [
        prose(rng, 200) for _ in range(30)
    ]
    model = LanguageIdentifier.fit(
        documents(spark, [(0, text, "ka", "s") for text in texts])
    )
    predictions = evaluate(
        spark,
        model.predict("value"),
        [prose(rng, 80, lang) for lang in ["ka", "qu"] * 20],
    )
    assert [rejected for *_, rejected in predictions] == [False, True] * 20


def test_training_sample_is_bounded_and_ignores_row_order_and_duplicates(spark):
    rows = make_edge_case_documents()[:90]
    sampled_models, reordered_models, full_models = (
        LanguageIdentifier.fit(
            documents(spark, training_rows), bytes_per_language=size
        ).models
        for training_rows, size in ((rows, 1500), (rows[::-1] * 2, 1500), (rows, 10**6))
    )
    assert collect_rows(sampled_models) == collect_rows(reordered_models)
    sizes = [
        np.array(collect_rows(models.select(F.size("grams")))).sum()
        for models in (sampled_models, full_models)
    ]
    assert sizes[0] < sizes[1]


def test_breaks_ties_by_language_name(spark):
    model = LanguageIdentifier.fit(
        documents(spark, [(1, "same words", lang, "s") for lang in ("b", "a")])
    )
    ((lang, score, _, rejected),) = evaluate(
        spark, model.predict("value"), ["same words"]
    )
    assert (lang, rejected) == ("a", False) and score == pytest.approx(0.5, abs=0.01)


def test_untrained_model_predicts_undetermined_and_rejects_only_text_without_letters(
    spark,
):
    untrained_model = LanguageIdentifier.fit(documents(spark, []))
    predictions = evaluate(spark, untrained_model.predict("value"), ["text", "1"])
    assert predictions == [("und", 0.0, None, False), ("und", 0.0, None, True)]


def test_held_out_labels_do_not_leak_into_training_on_edge_cases(spark):
    docs = documents(spark, make_edge_case_documents())
    mislabelled_df = docs.withColumn(
        "lang", when(jobs.is_held_out(5), "wrong").otherwise(col("lang"))
    )
    expected, actual = (
        collect_rows(df.select("doc_id", jobs.language_prediction(df)))
        for df in (docs, mislabelled_df)
    )
    assert expected == actual and len(expected) == len(make_edge_case_documents())


def test_job_is_accurate_on_held_out_sample(spark, sample_dir):
    labels = dict(collect_sql_rows(sample_dir, "SELECT doc_id, lang FROM documents"))
    predictions = collect_rows(
        jobs.document_languages(spark, sample_dir),
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        "rejected",
    )
    assert [row[:2] for row in predictions] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id in labels
    ]
    assert all(0 <= score <= 1 for *_, score, _ in predictions)
    assert (
        np.mean(
            [
                labels[doc_id] == lang and not rejected
                for doc_id, held_out, lang, _, rejected in predictions
                if held_out
            ]
        )
        > 0.98
    )


@pytest.mark.parametrize("unlearned", ["de", "en", "es", "fr"])
def test_rejects_only_language_excluded_from_training(spark, sample_dir, unlearned):
    docs = jobs.read_table(spark, sample_dir, "documents").withColumn(
        "is_foreign", col("lang") == unlearned
    )
    docs = docs.withColumn("lang", when(~col("is_foreign"), col("lang")))
    predictions_df = docs.filter(jobs.is_held_out(5)).withColumn(
        "rejected", jobs.language_prediction(docs)["rejected"]
    )
    rejection_rates = dict(
        collect_rows(
            predictions_df.groupBy("is_foreign").agg(avg(col("rejected").cast("int")))
        )
    )
    assert rejection_rates[True] > 0.98 and rejection_rates[False] < 0.01
