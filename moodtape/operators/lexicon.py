"""Lexicon-based sentiment scoring. Less accurate than a language model, but free, fast and needs no training."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, expr, lit, size, struct, when

from moodtape.functions.text import words
from moodtape.operators.tuning import with_columns_evaluated_once

# Common market news terms, grouped by polarity and by aspect.
POSITIVE_WORDS = (
    "approval",
    "boost",
    "bullish",
    "gain",
    "gains",
    "growth",
    "rally",
    "record",
    "recovery",
    "rise",
    "surge",
)
NEGATIVE_WORDS = (
    "ban",
    "bearish",
    "crash",
    "drop",
    "fall",
    "fraud",
    "hack",
    "lawsuit",
    "loss",
    "losses",
    "plunge",
    "slump",
)
ASPECT_KEYWORDS = {
    "price": ("price", "prices", "trading", "valuation"),
    "adoption": ("adoption", "customers", "merchants", "users"),
    "regulation": ("court", "law", "regulation", "regulator"),
    "technology": ("protocol", "software", "technology", "upgrade"),
}

# Additive smoothing: a pseudocount of neutral words keeps a single match from producing an extreme score.
NEUTRAL_WORDS = 2


@dataclass(frozen=True)
class Lexicon:
    """Lowercase sentiment words and aspect keywords to match."""

    positive: Sequence[str] = POSITIVE_WORDS
    negative: Sequence[str] = NEGATIVE_WORDS
    aspect_cues: Mapping[str, Sequence[str]] = field(
        default_factory=ASPECT_KEYWORDS.copy
    )


def _count_matches(vocabulary: Sequence[str]) -> Column:
    return size(F.filter("words", lambda word: word.isin(*vocabulary)))


def with_lexicon_scores(
    articles: DataFrame, text_col: str, lexicon: Lexicon
) -> DataFrame:
    """Add scores in the model's output schema: sentiment from net word polarity, confidence from the match count.

    An aspect is relevant if any of its keywords occurs, in which case it takes the overall score.
    """
    tokenized = with_columns_evaluated_once(articles, words=words(text_col))
    match_counts = with_columns_evaluated_once(
        tokenized,
        up=_count_matches(lexicon.positive),
        down=_count_matches(lexicon.negative),
    )
    polarity = expr(f"(up - down) / (up + down + {NEUTRAL_WORDS})")

    def score_aspect(name: str, keywords: Sequence[str]) -> Column:
        is_relevant = arrays_overlap("words", lit(list(keywords)))
        return struct(
            when(is_relevant, polarity).alias("sentiment"),
            is_relevant.alias("relevant"),
        ).alias(name)

    return match_counts.select(
        *articles.columns,
        polarity.alias("overall_sentiment"),
        expr(f"(up + down) / (up + down + {NEUTRAL_WORDS}) as confidence_score"),
        struct(
            *(
                score_aspect(name, keywords)
                for name, keywords in lexicon.aspect_cues.items()
            )
        ).alias("sentiment_aspects"),
    )
