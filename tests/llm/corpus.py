"""Small test corpora. All languages, words and texts are synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.builders import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "ka": "ka ki ku ta ti tu na ni mo ro".split(),
    "lö": "lö scha berg ung heit ver zü ach ein tz".split(),
    "мы": "мы да но ви ша ко ле ры ст ой".split(),
    "qu": "que eau ou oi é ç ment lle aux ion".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "fingerprint component_id address copies original size draw row fold score length offset piece ids host path "
    "verdict rule vector digest node rank n_tokens _salt _bucket _metadata a.b"
).split()


def prose(rng: Random, num_words: int, lang: str = "ka") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return regular documents plus duplicate texts, nulls, blanks, a very long text, and duplicate rows and ids."""
    rng = Random(1)
    languages = ["ka", "lö", "мы"]
    regular_docs = [
        (
            doc_id,
            prose(rng, rng.randint(20, 400), languages[doc_id % 3]),
            languages[doc_id % 3],
            f"s{doc_id % 5 % 4}",
        )
        for doc_id in range(10, 100)
    ]
    long_text = prose(rng, 30_000)
    return [
        *regular_docs,
        regular_docs[0],
        regular_docs[0],
        (11, "another text under a used id", "ka", "s0"),
        (1, regular_docs[2][1], None, None),
        (None, regular_docs[3][1], "ka", "S0"),
        (None, prose(rng, 50), "ka", "é"),
        (2, long_text, "ka", "s1"),
        (3, long_text.upper() + " end", "ka", "s2"),
        (4, None, "ka", "s0"),
        (5, "", None, None),
        (6, " \t\r\n\v\f", "lö", "only-blank"),
        (7, "12 345 -- !", "ka", "s0"),
        (8, "ÄB\u00a0cd\u2003It's  <|endoftext|>\n\n 🙂\x00", "lö", "s3"),
        (None, None, None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names and a map column, which every operator must tolerate."""
    conflicting_cols = (lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    return df.select("*", *conflicting_cols, create_map(lit(1), lit(2)).alias("pairs"))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows))
