"""Tests for the helpers shared by several corpus operators."""

from itertools import accumulate
from pathlib import Path
from random import Random
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit

from moodtape.llm import arrays
from moodtape.llm.addresses import address, ensure_addressable
from moodtape.llm.components import EDGE_SCHEMA, connected_components
from moodtape.llm.tasks import workspace
from moodtape.llm.totals import running_totals_by_hash, running_totals_in_order
from tests.builders import create_df
from tests.compare import collect_rows
from tests.llm import brute_force


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2**63 - 1)))
def test_varints_round_trip(numbers):
    data, offsets = arrays.to_varints(np.array(numbers, np.int64))
    assert arrays.from_varints(data).tolist() == numbers and offsets[-1] == len(data)


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.integers(0, 2**64 - 1)
        | st.integers(0, 9)
        | st.integers(2**64 - 9, 2**64 - 1)
    )
)
def test_distinct_hashes_distinguishes_low_order_bits(hashes):
    distinct, inverse_indices = arrays.distinct_hashes(np.array(hashes, np.uint64))
    assert (
        distinct.tolist() == sorted(set(hashes))
        and distinct[inverse_indices].tolist() == hashes
    )


@settings(database=None, deadline=None)
@given(st.lists(st.none() | st.text(" \t\n\v\x1c\xa0aZÄ")), st.integers(1, 20))
def test_split_words_over_batch_slices_matches_brute_force(texts, size):
    batch = pa.array(texts, pa.string())
    results = [
        arrays.split_words(batch[batch_slice])
        for batch_slice in arrays.slices_by_size(batch, size)
    ]
    expected = [brute_force.words(text) for text in texts]
    assert [word for words, _ in results for word in words.to_pylist()] == sum(
        expected, []
    )
    assert [count for _, counts in results for count in counts] == list(
        map(len, expected)
    )


def test_connected_components_handles_chains_and_hub_across_tasks(spark, no_broadcasts):
    shuffled_nodes = Random(0).sample(range(1000, 1120), 120)
    edges = (
        [(node, node - 1) for node in range(1, 40)]
        + [(node, 500) for node in range(501, 700)]
        + [(500, 499)]
    )
    edges += [
        (max(pair), min(pair)) for pair in zip(shuffled_nodes, shuffled_nodes[1:])
    ]
    expected = [
        (node, root)
        for root, end in ((0, 40), (499, 700), (1000, 1120))
        for node in range(root + 1, end)
    ]
    with workspace(spark) as materialize:
        assert (
            collect_rows(
                connected_components(
                    create_df(spark, EDGE_SCHEMA, edges),
                    materialize,
                    links_per_task=150,
                )
            )
            == expected
        )


def test_running_totals_span_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(300, numPartitions=5).selectExpr(
        "id", "id % 3 div 2 as kind", "xxhash64(id) as draw"
    )
    with workspace(session) as materialize:
        totals_df = running_totals_in_order(df, ["id"], materialize, total=col("id"))
        assert collect_rows(totals_df, "id", "total") == list(
            enumerate(accumulate(range(300)))
        )
    hash_ordered_rows = collect_rows(
        running_totals_by_hash(df, "kind", total=col("id")),
        "kind",
        "draw",
        "id",
        "total",
    )
    for kind in (0, 1):
        _, _, ids, totals = zip(*(row for row in hash_ordered_rows if row[0] == kind))
        assert list(totals) == list(accumulate(ids))


@pytest.mark.parametrize("shape", ["scan", "scanned twice", "exploded"])
def test_row_addresses_are_unique_and_only_derived_rows_are_materialized(
    spark, tmp_path, shape
):
    path = str(tmp_path / "rows")
    spark.range(10, numPartitions=2).select(lit(1).alias("same")).write.parquet(path)
    df = {
        "scan": spark.read.parquet(path).filter("same = 1"),
        "scanned twice": spark.read.parquet(path, path),
        "exploded": spark.read.parquet(path).withColumn("copy", explode(lit([1, 2]))),
    }[shape]
    addressable_df = ensure_addressable(df)
    assert (addressable_df is df) == (shape == "scan")
    assert (
        addressable_df.select(address(addressable_df)).distinct().count() == df.count()
    )


def test_workspace_cleans_up_its_tables_on_exit(spark):
    with workspace(spark) as materialize:
        file = Path(urlsplit(materialize(spark.range(3), "trial").inputFiles()[0]).path)
        assert file.exists()
    assert not file.parent.exists() and file.parent.parent.exists()
