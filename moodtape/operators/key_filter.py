"""Pre-filtering of large history tables by key, before any rows are shuffled or parsed."""

import math
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    floor,
    format_string,
    lit,
    octet_length,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from moodtape.operators.tuning import fits_broadcast
from moodtape.session import materialize

# Maximum count and total size of string or bigint keys to push down to the scan as an IN list.
MAX_IN_LIST_KEYS = 4096
MAX_IN_LIST_BYTES = 1 << 20

# Each key sets five bits within one 64-bit word. Twelve bits per key gives a false positive rate of about 1%.
BITS_PER_KEY = 12
NUM_HASHES = 5

# Words are broadcast in pages of this size to avoid the overhead of one row per word.
PAGE_WORDS = 1024

# Bloom filter size limits. Going below the minimum saves nothing, and the maximum fits 178 million keys.
MIN_FILTER_BYTES = 1 << 20
MAX_FILTER_BYTES = 256 << 20


class KeyFilter:
    """Keeps all rows matching the distinct ``keys``, with few false positives, using the first strategy that fits.

    1. An IN list pushed down to the scan. Parquet checks it against each row group's Bloom filter, dictionary and
       min/max statistics, and skips row groups that contain none of the keys. See ``Table.indexed_by``.
    2. A broadcast semi join on the keys.
    3. A broadcast Bloom filter, sized for the number of keys.

    The keys are read several times, so they should be materialized or cheap. Rows with a null key may be dropped.
    """

    def __init__(self, keys: DataFrame):
        self.keys = keys

    @property
    def is_selective(self) -> bool:
        """Whether the keys fit in the largest Bloom filter. If not, ``thin`` keeps every row."""
        return self._words * 8 <= MAX_FILTER_BYTES

    def thin(self, df: DataFrame) -> DataFrame:
        """Apply the filter to ``df``, which must contain the key columns under the same names."""
        if self._listed is not None:
            return df.filter(self._listed)
        if fits_broadcast(self.keys):
            return df.join(broadcast(self.keys), self.keys.columns, "left_semi").select(
                df.columns
            )
        if not self.is_selective:
            return df
        word_index, mask = self._word_and_bits()
        stored_word = col("_words")[(word_index % PAGE_WORDS).cast("int")]
        might_contain = (floor(word_index / PAGE_WORDS) == col("_page")) & (
            stored_word.bitwiseAND(mask) == mask
        )
        return df.join(broadcast(self._pages), might_contain, "left_semi")

    @cached_property
    def _size(self) -> tuple[int, int]:
        """The number of keys and their total size in bytes when cast to strings."""
        key_text = concat_ws(
            "", *(col(name).cast("string") for name in self.keys.columns)
        )
        return tuple(
            self.keys.agg(count("*"), zeroifnull(F.sum(octet_length(key_text)))).first()
        )

    @cached_property
    def _listed(self) -> Column | None:
        """The IN predicate, if applicable. Strings are untrusted and may be invalid UTF-8, so they are hex-encoded."""
        (name, dtype), *other_columns = self.keys.dtypes
        if other_columns or dtype not in ("string", "bigint"):
            return None
        if self._size[0] > MAX_IN_LIST_KEYS or self._size[1] > MAX_IN_LIST_BYTES:
            return None
        sql_literal = (
            format_string("string(x'%s')", F.hex(name))
            if dtype == "string"
            else format_string("%dL", name)
        )
        literals = [
            literal for (literal,) in self.keys.dropna().select(sql_literal).collect()
        ]
        return expr(f"`{name}` in ({', '.join(literals)})") if literals else lit(False)

    @property
    def _words(self) -> int:
        return PAGE_WORDS * math.ceil(
            max(self._size[0] * BITS_PER_KEY / 8, MIN_FILTER_BYTES) / (8 * PAGE_WORDS)
        )

    def _word_and_bits(self) -> tuple[Column, Column]:
        """Return a key's word index (from the high bits of its hash) and bit mask (from the low six-bit groups)."""
        key_hash = xxhash64(
            *(col(name).try_cast(dtype) for name, dtype in self.keys.dtypes)
        )
        positions = (
            shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(NUM_HASHES)
        )
        masks = (
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in positions
        )
        return shiftrightunsigned(key_hash, 6 * NUM_HASHES) % self._words, reduce(
            lambda a, b: a.bitwiseOR(b), masks
        )

    @cached_property
    def _pages(self) -> DataFrame:
        zero_words = self.keys.sparkSession.range(self._words).selectExpr(
            "id as word", "0L as bits"
        )
        masks = zero_words.union(self.keys.select(*self._word_and_bits()))
        words = masks.groupBy("word").agg(bit_or("bits").alias("bits"))
        sorted_words = sort_array(collect_list(struct("word", "bits")))["bits"]
        pages = words.groupBy(expr(f"word div {PAGE_WORDS}").alias("_page")).agg(
            sorted_words.alias("_words")
        )
        return materialize(pages, "bloom-filter")
