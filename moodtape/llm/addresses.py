"""Identify rows by physical address (file and row index), since ids may be null or duplicated.

Operators that filter or replicate documents compute their result on a few narrow columns, then join it back
on the address. The address is unique, so the join has no hot keys and shuffles each text at most once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, sequence, struct, xxhash64

from moodtape.session import materialize


def ensure_addressable(df: DataFrame) -> DataFrame:
    """Return ``df`` if its rows map directly to Parquet file rows, otherwise a materialized copy."""
    plan = df._jdf.queryExecution().analyzed()
    while (
        plan.nodeName() in ("Project", "Filter", "SubqueryAlias")
        and plan.deterministic()
    ):
        plan = plan.child()
    is_parquet_scan = (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )
    if is_parquet_scan and len(plan.relation().inputFiles()) == len(
        df._jdf.inputFiles()
    ):
        return df
    return materialize(df, "addressed")


def address(df: DataFrame) -> Column:
    """Return the ``address`` column (file path hash and row index). See ``ensure_addressable`` for valid input."""
    metadata = df.metadataColumn("_metadata")
    return struct(
        xxhash64(metadata["file_path"]).alias("file"),
        metadata["row_index"].alias("row"),
    ).alias("address")


def replicate_rows(df: DataFrame, copies_df: DataFrame) -> DataFrame:
    """Emit each row of an addressable ``df`` the number of times given in ``copies_df`` (``address``, ``copies``).

    A shuffled hash join avoids sorting the texts. It also prevents a broadcast join, which Spark would choose
    based on the on-disk size of the addresses, about 1/30 of their in-memory size.
    """
    copies_df = copies_df.filter("copies > 0").hint("shuffle_hash")
    joined_df = df.select(address(df), struct("*").alias("original")).join(
        copies_df, "address"
    )
    return joined_df.select("original", explode(sequence(lit(1), "copies"))).select(
        "original.*"
    )
