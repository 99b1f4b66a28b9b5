"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from moodtape.operators.key_filter import KeyFilter
from moodtape.operators.tuning import (
    fits_broadcast,
    get_shuffle_partitions,
    materialize_for_size_stats,
)
from moodtape.session import materialize

SALT = "_salt"

# Hash buckets per shuffle partition used to detect skew. With more buckets, fewer ordinary keys
# share a bucket with a hot key and get replicated along with it.
BUCKETS_PER_PARTITION = 16


class HotKeySalter:
    """Lazily detect the hot keys of ``rows`` and split them by salting.

    Detection costs one extra pass over the key columns. It counts rows per hash bucket instead of per
    key, so the shuffle is negligible. A bucket that holds n times the average partition size is split
    n ways. Fewer buckets than there are partitions can exceed that average, which bounds the size of
    the broadcast table of split counts.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str]):
        self.rows = rows
        self.on = list(on)

    def join(
        self, lookup: DataFrame, how: str = "left", size_proxy: DataFrame | None = None
    ) -> DataFrame:
        """Join ``rows`` to a ``lookup`` with few rows per key, broadcasting it if small and salting otherwise.

        If Spark can't estimate the lookup's size, pass a stored DataFrame of the same size as ``size_proxy``.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"a {how} join can't be salted: it would repeat unmatched lookup rows"
            )
        if fits_broadcast(lookup if size_proxy is None else size_proxy):
            return self.rows.join(broadcast(lookup), self.on, how)
        return (
            self.scattered()
            .join(self.replicated(lookup), [*self.on, SALT], how)
            .drop(SALT)
        )

    def scattered(self) -> DataFrame:
        """Return ``rows`` with a salt that is deterministic across task retries.

        Hashing row values spreads a key confined to one partition; hashing the partition id spreads duplicate rows.
        """
        hashable_cols = [
            name
            for name, dtype in self.rows.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        return self._salted(
            self.rows, pmod(xxhash64(spark_partition_id(), *hashable_cols), "_splits")
        )

    def replicated(self, other: DataFrame) -> DataFrame:
        """Replicate each row of ``other`` once per possible salt value of its key."""
        return self._salted(other, explode(sequence(lit(0), col("_splits") - 1)))

    def _bucket(self) -> Column:
        return pmod(
            xxhash64(*self.on),
            get_shuffle_partitions(self.rows) * BUCKETS_PER_PARTITION,
        )

    @cached_property
    def _splits(self) -> DataFrame:
        sizes = self.rows.groupBy(self._bucket().alias("_bucket")).count()
        avg_partition_size = sizes.agg(
            F.sum("count") / get_shuffle_partitions(self.rows)
        ).scalar()
        splits = sizes.select(
            "_bucket",
            ceil(col("count") / avg_partition_size).cast("int").alias("_splits"),
        )
        return materialize(splits.filter("_splits > 1"), "hot-keys")

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        if fits_broadcast(self.rows):
            # The whole input fits in a single task, so no key is worth splitting.
            return df.withColumn(SALT, lit(0))
        return (
            df.withColumn("_bucket", self._bucket())
            .join(broadcast(self._splits), "_bucket", "left")
            .fillna({"_splits": 1})
            .select(*df.columns, salt.alias(SALT))
        )


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup`` with few rows per key.

    Adaptive query execution doesn't split a skewed join when one side is aggregated on the join key, as
    lookups usually are.
    """
    return HotKeySalter(df, on).join(lookup, how)


def prefilter_if_broadcastable(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` only if that needs no shuffle. A downstream join must apply the exact filter."""
    keys = keys_df.select(*on)
    return (
        df.join(broadcast(keys), list(on), "left_semi") if fits_broadcast(keys) else df
    )


def prefilter_by_keys(df: DataFrame, keys: DataFrame | KeyFilter) -> DataFrame:
    """Keep the rows that match the distinct ``keys``, with a false positive rate of at most 2%.

    No rows are shuffled unless there are too many keys for a selective filter.
    """
    key_filter = keys if isinstance(keys, KeyFilter) else KeyFilter(keys)
    if key_filter.is_selective:
        return key_filter.thin(df)
    return lookup_join(df, key_filter.keys, key_filter.keys.columns, "left_semi")


def prefilter_if_large(history: DataFrame, keys: DataFrame) -> DataFrame:
    """Approximately filter a large ``history`` to the distinct ``keys``. A downstream join must apply the exact filter.

    A small history is returned unchanged, which avoids the Spark jobs that size the key set.
    """
    return (
        history
        if fits_broadcast(history)
        else KeyFilter(materialize_for_size_stats(keys, "keys")).thin(history)
    )


def exclude_seen_keys(df: DataFrame, seen: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` isn't in ``seen``. ``df`` must be unique on ``key``.

    ``seen`` is deduplicated before the shuffle, so repeated keys don't cause skew. If it is large,
    it is first prefiltered to the keys of ``df``.
    """
    seen = prefilter_if_large(seen.select(key).filter(isnotnull(key)), df.select(key))
    return df.join(seen.distinct(), key, "left_anti")
