"""Language identification: predict the language whose character model has the lowest cross-entropy on a text.

Even the best model may fit poorly, so each language has a rejection threshold slightly above the cross-entropy of
its held-out texts. Texts can quote other languages, so training and scoring work on passages: a model trained on
the quotations would accept their languages as its own, and no single model fits a mixed-language text. Whole texts
that differ from the rest of their label but resemble each other, such as those in a second script, are treated as
a variety of the language and get a separate model.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from moodtape.functions.columns import ColumnOrName
from moodtape.llm.kneser_ney import CharacterModel, Windows, cross_entropies
from moodtape.llm.tasks import map_groups, map_text, workspace
from moodtape.llm.totals import running_totals_by_hash
from moodtape.operators.skew import lookup_join
from moodtape.operators.tuning import estimate_size_bytes
from moodtape.session import materialize

UNDETERMINED = "und"

# Cap on the combined size of the models, since they are broadcast to every task.
MAX_MODEL_BYTES = 128 << 20

# Number of cross-validation folds used for calibration.
_HOLDOUT_FOLDS = 5

# Lower bound on the standard deviation of cross-entropies, in bits, since small samples can underestimate it.
_MIN_STDDEV = 0.25

# Texts are split evenly into passages of at most this many characters, roughly one sentence.
_PASSAGE_LENGTH = 100

# A repeated substring of this many characters is treated as a duplicate.
_DUPLICATE_MATCH_LENGTH = 32

# This fraction of passages, those with the rarest letters, is used for training only if a model of the rest accepts it.
_SUSPECT_FRACTION = 0.1

# Removing outlier passages exposes further outliers, so filtering repeats for up to this many rounds,
# stopping once at most this fraction of passages is reclassified.
_MAX_FILTER_ROUNDS = 8
_CONVERGENCE_FRACTION = 0.001

# A variety needs this many texts, each with at most this fraction of its passages fitting the label's main model.
_VARIETY_TEXTS = 3
_VARIETY_OVERLAP = 0.1

# A variety without its own script must beat unigrams by this many bits per character, which rules out random letters.
_VARIETY_STRUCTURE = 0.5

# Alphanumeric keys, email addresses and URLs contain letters but carry no language signal.
_NON_LINGUISTIC_TOKEN = r"[!-~]*([0-9]|\w@\w|://)[!-~]*"

# Matches any word separator other than a single space.
_WORD_SEPARATOR = r"[^\pL\pM]{2,}|[^\pL\pM ]"

_MODEL_SCHEMA = (
    "lang string, order int, limit double, slope double, "
    "grams array<bigint>, discounted array<float>, contexts array<bigint>, backoff array<float>"
)
_PREDICTION_SCHEMA = (
    "struct<lang: string, score: double, cross_entropy: double, rejected: boolean>"
)


class LanguageIdentifier(NamedTuple):
    """Language classifier. ``models`` has one row per language or variety and can be saved and loaded as a table."""

    models: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_col: str = "text",
        lang_col: str = "lang",
        order: int = 5,
        bytes_per_language: int = 2_000_000,
        false_rejection_rate: float = 0.005,
    ) -> Self:
        """Fit models on a deduplicated sample of the rows that have a language label and at least one letter.

        Other columns are ignored. If no rows qualify, no models are fitted.

        Texts are sampled in hash order until a language reaches ``bytes_per_language``; longer texts are first split
        into chunks. This bounds both the per-language training task and the model size. Passages with an unusually
        high cross-entropy for their label are outliers, and are used only if they make up three or more whole texts
        that form a variety. A model's rejection threshold (``limit``) is set a margin above the held-out
        cross-entropy exceeded by ``false_rejection_rate`` of its passages.
        """
        labelled = (
            docs.select(col(lang_col).cast("string"), text_col)
            .toDF("lang", "text")
            .dropna()
        )
        labelled = labelled.withColumn(
            "text", explode(_pieces(col("text"), bytes_per_language))
        )
        labelled = labelled.withColumns(
            {"draw": xxhash64("text"), "size": octet_length("text")}
        )
        labelled = labelled.filter(col("text").rlike(r"\p{L}"))
        with workspace(docs.sparkSession) as store:
            sizes = store(labelled.select("lang", "draw", "size").distinct(), "sizes")
            in_budget = running_totals_by_hash(sizes, "lang", drawn=col("size")).filter(
                f"drawn - size < {bytes_per_language}"
            )
            hash_cutoffs = store(
                in_budget.groupBy("lang").agg(F.max("draw").alias("last_draw")),
                "sample-ends",
            )
            sample = lookup_join(labelled, hash_cutoffs, ["lang"], "inner").filter(
                "draw <= last_draw"
            )
            sample = sample.select(
                "lang", "draw", make_valid_utf8("text").alias("text")
            ).distinct()

            def fit_language(texts: pa.Table) -> list[list]:
                varieties = _fit_varieties(
                    texts.sort_by("draw")["text"].combine_chunks(),
                    order,
                    false_rejection_rate,
                )
                return list(
                    map(
                        list,
                        zip(
                            *(
                                (texts["lang"][0].as_py(), order, *row)
                                for row in varieties
                            )
                        ),
                    )
                )

            return cls(
                materialize(
                    map_groups(sample, "lang", fit_language, _MODEL_SCHEMA),
                    "language-models",
                )
            )

    def predict(self, text: ColumnOrName) -> Column:
        """Return a struct of ``lang``, ``score`` (0 to 1), ``cross_entropy`` and ``rejected`` for the full text.

        The score is the language's posterior probability among the trained languages, times the expected fraction
        of the text that is in any of them. A text is rejected if that fraction is below 0.5. Punctuation, numbers,
        alphanumeric keys, email addresses and URLs act only as word separators. Ties go to the first language in
        code point order. A text that is null or has no letters is ``und``, scores 0 and is rejected. With no trained
        languages, all texts are ``und``, but those containing a letter are not rejected. The prediction depends only
        on the text, regardless of its length, so duplicates get the same result.
        """
        if estimate_size_bytes(self.models) > MAX_MODEL_BYTES:
            raise ValueError(
                "the models are too large to broadcast; fit them on fewer bytes per language"
            )
        models = self.models.sparkSession.sparkContext.broadcast(
            self.models.toArrow().sort_by("lang")
        )
        return map_text(text, partial(_predict, broadcast=models), _PREDICTION_SCHEMA)


def _pieces(text: Column, max_bytes: int) -> Column:
    """Split the text into chunks of at most ``max_bytes``, leaving it as a single chunk if it already fits."""
    length = max(max_bytes // 4, 1)
    chunks = transform(
        sequence(lit(1), F.length(text), lit(length)),
        lambda pos: substring(text, pos, length),
    )
    return when(octet_length(text) <= max_bytes, F.array(text)).otherwise(chunks)


def _split_passages(texts: pa.Array, order: int) -> tuple[Windows, np.ndarray]:
    """Return windows over the words of ``texts``, indexed by passage, and the text index of each passage."""
    words = pc.replace_substring_regex(texts.fill_null(""), _NON_LINGUISTIC_TOKEN, " ")
    words = pc.utf8_trim(pc.replace_substring_regex(words, _WORD_SEPARATOR, " "), " ")
    points = Windows.of(words, order).points
    lengths = pc.utf8_length(words).to_numpy() + 1
    counts = -(-lengths // _PASSAGE_LENGTH)
    text_ids = np.repeat(np.arange(len(texts)), counts)
    ends = np.cumsum(counts)
    passage_ids = np.arange(len(text_ids), dtype=np.int32)
    row_counts = (lengths[text_ids] + ends[text_ids] - 1 - passage_ids) // counts[
        text_ids
    ]
    row_passage_ids = np.repeat(
        np.insert(passage_ids, ends, len(text_ids)),
        np.insert(row_counts, ends, order - 1),
    )
    return Windows(points, row_passage_ids[: len(points)], len(text_ids)), text_ids


def _costs(entropies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return cross-entropies reduced by about one standard error, so short texts are less likely to be rejected."""
    return entropies / (1 + 1 / np.sqrt(lengths))


def _held_out_entropies(
    passages: Windows, train_mask: np.ndarray, n_folds: int
) -> np.ndarray:
    """Return each passage's out-of-fold cost, fitting on all training passages if the other folds have none."""
    costs = []
    folds = np.arange(passages.n_texts) * n_folds // passages.n_texts
    for fold in np.unique(folds):
        fold_train_mask = train_mask & (folds != fold)
        fold_model = CharacterModel.fit(
            passages.only(fold_train_mask if fold_train_mask.any() else train_mask)
        )
        costs.append(
            _costs(*cross_entropies([fold_model], passages.only(folds == fold)))[0]
        )
    return np.concatenate(costs)


def _robust_stats(costs: np.ndarray, weights: np.ndarray) -> tuple[float, float, float]:
    """Return the weighted median, a MAD-based standard deviation, and the upper outlier threshold."""
    weighted_median = partial(
        np.quantile, q=0.5, weights=weights, method="inverted_cdf"
    )
    median_cost = weighted_median(costs)
    stddev = 1.4826 * weighted_median(abs(costs - median_cost))
    return median_cost, stddev, median_cost + max(3 * stddev, 2 * _MIN_STDDEV)


def _unigram_entropies(passages: Windows) -> np.ndarray:
    """Return each passage's cost under a character unigram model fitted on all the passages."""
    unigrams = passages._replace(points=passages.points[:, -1:])
    return _costs(*cross_entropies([CharacterModel.fit(unigrams)], unigrams))[0]


def _inlier_mask(passages: Windows, weights: np.ndarray) -> np.ndarray:
    """Flag inlier passages. The unigram pass catches languages quoted so often that n-grams would learn them."""
    costs = _unigram_entropies(passages)
    is_inlier = costs <= np.quantile(
        costs, 1 - _SUSPECT_FRACTION, weights=weights, method="inverted_cdf"
    )
    for _ in range(_MAX_FILTER_ROUNDS):
        costs = _held_out_entropies(passages, is_inlier, n_folds=2)
        *_, outlier_threshold = _robust_stats(costs, weights)
        was_inlier = is_inlier
        is_inlier = costs <= outlier_threshold
        if np.mean(was_inlier != is_inlier) <= _CONVERGENCE_FRACTION:
            break
    return is_inlier


def _fit_varieties(
    texts: pa.Array, order: int, false_rejection_rate: float
) -> Iterator[tuple]:
    """Yield ``(limit, slope, *arrays)`` per variety, repeatedly fitting the majority of a label's remaining texts."""
    seen_chars = []
    while not seen_chars or len(texts) >= _VARIETY_TEXTS:
        passages, text_ids = _split_passages(texts, order)
        is_inlier, median_cost, model = _fit_calibrated_model(
            texts, passages, false_rejection_rate
        )
        inliers = passages.only(is_inlier)
        chars, counts = np.unique(inliers.points[:, -1], return_counts=True)
        has_new_script = 2 * counts[np.isin(chars, seen_chars)].sum() < counts.sum()
        if (
            has_new_script
            or median_cost
            <= np.median(_unigram_entropies(inliers)) - _VARIETY_STRUCTURE
        ):
            seen_chars += chars.tolist()
            yield model
        is_remaining = np.bincount(
            text_ids, is_inlier
        ) <= _VARIETY_OVERLAP * np.bincount(text_ids)
        if is_remaining.all():
            return
        texts = texts.filter(is_remaining)


def _fit_calibrated_model(
    texts: pa.Array, passages: Windows, false_rejection_rate: float
) -> tuple:
    """Return the inlier mask, median inlier cost and model (rejection threshold, log-odds slope at it, arrays)."""
    # Downweight duplicates: their cost is near zero, so enough of them would make all other passages look like outliers.
    weights = _split_passages(texts, _DUPLICATE_MATCH_LENGTH)[0].distinct_rows()
    is_inlier = _inlier_mask(passages, weights)
    inlier_costs = _held_out_entropies(passages, is_inlier, _HOLDOUT_FOLDS)[is_inlier]
    median_cost, stddev, outlier_threshold = _robust_stats(
        inlier_costs, weights[is_inlier]
    )
    limit = max(
        outlier_threshold,
        np.quantile(inlier_costs, 1 - false_rejection_rate, method="higher")
        + _MIN_STDDEV,
    )
    slope = 2 * (limit - median_cost) / max(stddev, _MIN_STDDEV) ** 2
    return (
        is_inlier,
        median_cost,
        (limit, slope, *CharacterModel.fit(passages.only(is_inlier))),
    )


def _predict(texts: pa.Array, broadcast: Broadcast) -> pa.Array:
    table = broadcast.value
    names = ["lang", "score", "cross_entropy", "rejected"]
    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    unknown = pc.make_struct(
        UNDETERMINED,
        0.0,
        pa.scalar(None, pa.float64()),
        pc.invert(has_letter),
        field_names=names,
    )
    if not len(table):
        return unknown

    arrays = zip(*(table[name] for name in CharacterModel._fields))
    models = [
        CharacterModel(*(array.values.to_numpy() for array in row)) for row in arrays
    ]
    passages, text_ids = _split_passages(texts, table["order"][0].as_py())
    entropies, lengths = cross_entropies(models, passages)
    best_per_passage = entropies.argmin(axis=0)
    text_lengths = np.bincount(text_ids, lengths)
    margin = table["limit"].to_numpy()[best_per_passage] - _costs(
        entropies.min(axis=0), lengths
    )
    known_prob = (
        1 + np.tanh(table["slope"].to_numpy()[best_per_passage] * margin / 2)
    ) / 2
    known_fraction = np.bincount(text_ids, known_prob * lengths) / text_lengths

    bits = np.array([np.bincount(text_ids, row * lengths) for row in entropies])
    best_per_text = bits.argmin(axis=0)
    min_bits = bits.min(axis=0)
    odds = np.exp2(min_bits - bits)
    labels = table["lang"].to_numpy()
    posterior = (odds * (labels[:, None] == labels)[:, best_per_text]).sum(
        axis=0
    ) / odds.sum(axis=0)
    lang = pa.array(labels, pa.string()).take(best_per_text)
    predicted = pa.StructArray.from_arrays(
        [
            lang,
            posterior * known_fraction,
            min_bits / text_lengths,
            known_fraction < 0.5,
        ],
        names,
    )
    return pc.if_else(has_letter, predicted, unknown)
