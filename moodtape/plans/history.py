"""Selective key lookups in history tables with large rows, such as page captures or model replies."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from moodtape.operators.key_filter import KeyFilter
from moodtape.operators.skew import prefilter_by_keys
from moodtape.operators.tuning import fits_broadcast, materialize_for_size_stats
from moodtape.session import run_concurrently
from moodtape.sources import tables
from moodtape.sources.days import DateRanges, date_of
from moodtape.sources.tables import Table
from moodtape.sources.warehouse import Warehouse

# History tables landed by upstream systems. The sentiment table is omitted because its first purge rewrites it anyway.
LANDED_HISTORIES = (tables.URL_TEXT, tables.PAGE_CAPTURES, tables.MODEL_REPLIES)


def read_history_for_keys(store: Warehouse, table: Table, keys: DataFrame) -> DataFrame:
    """Read all rows of a date-partitioned table that match the distinct ``keys``. May include non-matching rows.

    Scans the key and time columns across the whole history to find matching dates, then reads only those in full.
    """
    history = store.read(table)
    if fits_broadcast(history):
        return history
    key_filter = KeyFilter(materialize_for_size_stats(keys, "keys"))
    key_dates = key_filter.thin(history).select(
        *keys.columns, date_of(history, table.dated_by).cast("string").alias("_day")
    )
    date_ranges = DateRanges.of(
        key_dates.distinct().join(key_filter.keys, keys.columns, "left_semi"), "_day"
    )
    return prefilter_by_keys(store.read(table, date_ranges), key_filter)


def history_index_build(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rewrite landed texts, pages and model calls with Bloom filters on their URLs, and count each table's rows.

    Files written by jobs already have Bloom filters, but upstream files do not, so a lookup of a few URLs would
    need a full scan. Row contents are unchanged. Later builds rewrite only data landed or written since the last one.
    """
    store = Warehouse(spark, data_dir, work_dir)
    run_concurrently(
        spark,
        *(
            partial(store.purge, table, lambda df, _: df, "index")
            for table in LANDED_HISTORIES
        )
    )
    counts = (
        store.read(table).select(
            lit(table.name).alias("table_name"), count("*").alias("indexed_rows")
        )
        for table in LANDED_HISTORIES
    )
    return reduce(DataFrame.union, counts)
