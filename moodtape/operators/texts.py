"""Operators for the scraped article text table, which stores its numbers and booleans as strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, regexp_extract, when

# Strings that represent a missing value.
NULL_SENTINELS = ("None", "nan")


def is_scorable() -> Column:
    """Check whether the row has a successfully scraped text, even a blank one."""
    return (col("success") == "True") & col("text").isNotNull()


def deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Deduplicate successfully scraped texts by URL, keeping the one that sorts last."""
    return texts.filter(is_scorable()).groupBy("url").agg(F.max("text").alias("text"))


def encode_texts(outcomes: DataFrame) -> DataFrame:
    """Encode successful scrapes as table rows. Failed URLs get no row, so they stay in the crawl frontier."""
    return outcomes.filter("success").selectExpr(
        "url",
        "text",
        "'200' as status_code",
        "'True' as success",
        "cast(attempt as string) as retry_count",
        "scraping_method",
    )


def _is_missing(col_name: str) -> Column:
    return col(col_name).isNull() | col(col_name).isin(*NULL_SENTINELS)


def _parse_integer(col_name: str) -> Column:
    """Parse an integer from a string column. Some were written as floats, so ``200.0`` parses as 200."""
    return regexp_extract(col_name, r"\A(\d{1,9})(?:\.0)?\z", 1).try_cast("int")


def is_decodable() -> Column:
    """Check whether ``success``, ``status_code`` and ``retry_count`` can all be decoded."""
    status_ok, retries_ok = (
        _is_missing(name) | _parse_integer(name).isNotNull()
        for name in ("status_code", "retry_count")
    )
    return (
        col("success").isin("True", "False").eqNullSafe(True) & status_ok & retries_ok
    )


def decode_texts(texts: DataFrame) -> DataFrame:
    """Decode every row into typed columns. A malformed value becomes null and sets ``readable`` to false."""
    return texts.select(
        "url",
        "text",
        expr(
            "case success when 'True' then true when 'False' then false end as success"
        ),
        _parse_integer("status_code").alias("status_code"),
        _parse_integer("retry_count").alias("retry_count"),
        when(~_is_missing("scraping_method"), col("scraping_method")).alias(
            "scraping_method"
        ),
        length("text").cast("long").alias("text_chars"),
        is_decodable().alias("readable"),
    )
