"""Near-duplicate text detection using SimHash fingerprints (Charikar 2002) and BK-trees.

Only distinct fingerprints are searched, so exact duplicates add no search cost. With a single tree, every
query would visit almost every node. Instead, the bits are split into blocks: two fingerprints within the
radius differ in at most that many blocks, so they share a *bucket*, and each bucket has its own tree.
The search has no false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from moodtape.functions.columns import ColumnOrName
from moodtape.llm.addresses import address, ensure_addressable, replicate_rows
from moodtape.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    segment_ids,
    spans,
    split_words,
)
from moodtape.llm.bk_tree import BKTrees
from moodtape.llm.components import EDGE_SCHEMA, DisjointSets, connected_components
from moodtape.llm.tasks import (
    Columns,
    ScratchStore,
    map_batches,
    map_text,
    shard_id,
    workspace,
)
from moodtape.operators.skew import lookup_join
from moodtape.operators.tuning import fits_broadcast, repartition_small_input
from moodtape.session import materialize

HASH_SEED = 42

# Bucket keys are widened until about this many unrelated fingerprints share a bucket by chance.
_BUCKET_SIZE = 256
_MAX_KEY_BLOCKS = 4

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_TREE_SCHEMA = "shard int, part int, " + ", ".join(
    f"{name} array<bigint>" for name in BKTrees._fields
)


def simhash(text: ColumnOrName, shingle_words: int = 4) -> Column:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Shingles are space-joined word n-grams with A-Z lowercased; repeated shingles count each time. A text with
    fewer than ``shingle_words`` words is a single shingle, and a null or blank text has fingerprint 0.
    """
    return map_text(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = 32_768,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicate rows.

    Texts are connected if their fingerprints are within Hamming distance ``max_distance``, so all null and blank
    texts are grouped together. ``component_id`` is the smallest id in the connected component, and is null only if
    all its ids are null. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    Each task holds at most roughly twice ``shard_size`` fingerprints at a time.
    """
    texts = repartition_small_input(
        docs.select(id_col, text_col).toDF("doc_id", "text")
    )
    with workspace(docs.sparkSession) as store:
        fingerprints = materialize(
            texts.select("doc_id", simhash("text", shingle_words).alias("fingerprint")),
            "simhash",
        )
        clusters = _cluster_fingerprints(
            fingerprints, col("doc_id"), max_distance, shard_size, store
        )
        component_ids = clusters.groupBy("root").agg(
            F.min("first").alias("component_id")
        )
        groups = materialize(
            lookup_join(clusters, component_ids, ["root"]).select(
                "fingerprint", "component_id"
            ),
            "groups",
        )
    return lookup_join(fingerprints, groups, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = 32_768,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group as defined by ``near_duplicate_groups``.

    The row with the smallest id is kept, with nulls last and ties broken arbitrarily. Empty input returns no rows.
    """
    docs = ensure_addressable(docs)
    texts = repartition_small_input(
        docs.select(address(docs), id_col, text_col).toDF("address", "doc_id", "text")
    )
    fingerprints = texts.withColumn("fingerprint", simhash("text", shingle_words))
    sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", "address")
    with workspace(docs.sparkSession) as store:
        clusters = _cluster_fingerprints(
            fingerprints, sort_key, max_distance, shard_size, store
        )
        representatives = clusters.groupBy("root").agg(F.min("first").alias("first"))
        copy_counts = materialize(
            representatives.select("first.address", lit(1).alias("copies")), "kept"
        )
    return replicate_rows(docs, copy_counts)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, n_words = split_words(texts)
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    start_word = spans(lengths_to_offsets(n_words)[:-1], n_shingles)
    end_word = start_word + np.repeat(np.minimum(n_words, shingle_words), n_shingles)

    buffer = data.tobytes()
    digest = xxhash.xxh64_intdigest
    bounds = zip(memoryview(offsets[start_word]), memoryview(offsets[end_word] - 1))
    hashes = np.fromiter(
        (digest(buffer[start:stop], HASH_SEED) for start, stop in bounds),
        "<u8",
        len(start_word),
    )

    bin_offsets = segment_ids(n_shingles) * 256
    histograms = (
        np.bincount(bin_offsets + byte, minlength=256 * len(texts))
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    return pa.array(
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _cluster_fingerprints(
    fingerprints: DataFrame,
    sort_key: Column,
    radius: int,
    shard_size: int,
    store: ScratchStore,
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``sort_key`` as ``first`` and its component ``root``."""
    if not 0 <= radius < 32:
        raise ValueError(f"the distance must be from 0 to 31 bits, not {radius}")
    vertices = store(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "fingerprints",
    )
    roots = connected_components(
        _links(vertices, radius, shard_size, store), store
    ).toDF("fingerprint", "root")
    clusters = vertices.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    return store(clusters, "classes")


def _links(
    fingerprints: DataFrame, radius: int, shard_size: int, store: ScratchStore
) -> DataFrame:
    """Return edges spanning the components. Each part of a shard queries its own trees and those of earlier parts."""
    parts = store(_partition_buckets(fingerprints, radius, shard_size, store), "shards")
    trees = store(map_batches(parts, _build_trees, _TREE_SCHEMA), "bk-trees")
    probes = parts.withColumn("part", explode(sequence(lit(0), "part")))
    # Trees that are too large to broadcast are shuffled only to the tasks that probe them.
    joined = probes.join(
        broadcast(trees) if fits_broadcast(trees) else trees, ["shard", "part"]
    )
    return map_batches(joined, partial(_probe_trees, radius=radius), EDGE_SCHEMA)


def _partition_buckets(
    fingerprints: DataFrame, radius: int, shard_size: int, store: ScratchStore
) -> DataFrame:
    """Hash buckets into shards that are half full on average. Oversized shards are split into parts, one per row."""
    count = fingerprints.count()
    masks = bucket_masks(count, radius)
    buckets = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    entries = fingerprints.select(
        "fingerprint", explode(array(buckets)).alias("bucket")
    )
    entries = entries.withColumn(
        "shard", shard_id(2 * count * len(masks) // shard_size + 1, "bucket")
    )
    oversized_shards = (
        entries.groupBy("shard")
        .agg(ceil(F.count("*") / shard_size).alias("parts"))
        .filter("parts > 1")
    )
    part = pmod(xxhash64("fingerprint"), coalesce("parts", lit(1))).cast("int")
    return (
        lookup_join(entries, store(oversized_shards, "crowded-shards"), ["shard"])
        .groupBy("shard", part.alias("part"))
        .agg(collect_list(struct("bucket", "fingerprint")).alias("entries"))
    )


def bucket_masks(count: int, radius: int) -> list[int]:
    """Return signed bitmasks that widen with ``count``. Fingerprints within ``radius`` match on at least one."""
    for key_blocks in range(1, _MAX_KEY_BLOCKS + 1):
        if count <= _BUCKET_SIZE * 2 ** (64 * key_blocks / (key_blocks + radius)):
            break
    n_blocks = key_blocks + radius
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, n_blocks))
        for first_bit in range(n_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, key_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _unpack_entries(entries: pa.ListScalar) -> list[np.ndarray]:
    return [field.to_numpy() for field in entries.values.flatten()]


def _build_trees(parts: pa.RecordBatch) -> Iterator[Columns]:
    trees = [BKTrees.build(*_unpack_entries(entries)) for entries in parts["entries"]]
    yield parts["shard"], parts["part"], *map(list, zip(*trees))


def _probe_trees(met: pa.RecordBatch, radius: int) -> Iterator[Columns]:
    for row, entries in enumerate(met["entries"]):
        trees = BKTrees(*(met[name][row].values.to_numpy() for name in BKTrees._fields))
        yield _spanning_edges(trees, *_unpack_entries(entries), radius)


def _spanning_edges(
    trees: BKTrees, buckets: np.ndarray, probes: np.ndarray, radius: int
) -> Columns:
    """Find spanning edges, pruning subtrees fully inside a probe's component to avoid all-pairs comparisons.

    Subtree component labels are recomputed each time the number of processed probes doubles.
    """
    fingerprints, vertex_ids = np.unique(
        np.concatenate([trees.nodes, probes]), return_inverse=True
    )
    node_ids, probe_ids = np.split(vertex_ids, [len(trees.nodes)])
    union_find = DisjointSets(len(fingerprints))
    for batch in np.split(
        np.arange(len(probes)), 1 << np.arange(6, len(probes).bit_length())
    ):
        subtree_labels = trees.shared_labels(union_find.find(node_ids))

        def can_skip(probe: np.ndarray, node: np.ndarray) -> np.ndarray:
            return union_find.find(probe_ids[batch[probe]]) == subtree_labels[node]

        for probe, node in trees.search(
            buckets[batch], probes[batch], radius, can_skip
        ):
            union_find.union(probe_ids[batch[probe]], node_ids[node])
    return union_find.spanning_links(fingerprints)
