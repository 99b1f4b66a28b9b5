"""Call a remote service, or a model running inside the task, for the rows of a DataFrame."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodtape.session import enable_pickle_by_value
from moodtape.sources.pacing import RateLimiter

# Rows per batch exchanged between Spark and Python. Kept small because requests and responses can be whole pages.
ROWS_PER_BATCH = 128

# Error reported when a replayed request has no recorded response.
NOT_RECORDED = "NotRecorded"


def call_per_task(
    requests: DataFrame,
    handler: Callable[[Iterator[dict], RateLimiter], Iterable[dict]],
    ddl: str,
) -> DataFrame:
    """Run ``handler(rows, rate_limiter)`` once per task, on its rows in order, yielding rows of schema ``ddl``.

    Spark repeats the calls whenever it recomputes the result, so write it out before any downstream use.
    """
    enable_pickle_by_value()
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BATCH):
                yield from batch.slice(start, ROWS_PER_BATCH).to_pylist()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for responses in batched(
            handler(iter_rows(batches), RateLimiter()), ROWS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(list(responses), schema)

    return requests.mapInArrow(process_partition, ddl)


def call_per_row(
    requests: DataFrame, handler: Callable[[dict, RateLimiter], dict], ddl: str
) -> DataFrame:
    """Like ``call_per_task``, but call ``handler(row, rate_limiter)`` to produce one output row per request."""
    return call_per_task(
        requests,
        lambda rows, rate_limiter: (handler(row, rate_limiter) for row in rows),
        ddl,
    )
