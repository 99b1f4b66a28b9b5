"""Detect near-duplicate embeddings by cosine similarity, using one HNSW index per shard.

Identical vectors are deduplicated first. Each distinct vector queries every shard's index, with the beam width
increased until recall against brute force reaches the target. A beam cannot hold a large group of near-duplicates,
so it only needs to find one member: nodes connected by index edges above the threshold form a *cluster* (the
``clump`` column), and once two clusters match, all their members are compared exactly, in blocks. Tasks emit only
per-vector match counts and the edges that span each connected component.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from moodtape.llm.arrays import lengths_to_offsets, spans
from moodtape.llm.components import EDGE_SCHEMA, DisjointSets, connected_components
from moodtape.llm.hnsw import HNSWIndex
from moodtape.llm.tasks import Columns, ScratchStore, map_shards, shard_id, workspace
from moodtape.llm.vectors import (
    MIN_SHARDS,
    to_padded_matrix,
    get_count_and_dimension,
    is_valid_vector,
    map_shard_pairs,
    compute_num_shards,
    normalize_rows,
)
from moodtape.operators.skew import lookup_join
from moodtape.session import materialize

log = logging.getLogger(__name__)

# The indexes use single precision, so accept candidates up to this far below the threshold.
_MARGIN = 1e-4

_ROW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class GraphSettings:
    """Settings for building HNSW indexes and checking their recall.

    The beam width doubles from ``first_beam`` until it reaches ``target_recall`` against brute force: first on
    ``audit_size`` synthetic probes exactly at the threshold from a node, then on as many real queries for each
    shard pair. Each vector pair is searched in both directions, so far fewer are missed than the target suggests.
    """

    shard_size: int = 65_536
    degree: int = 16
    build_beam: int = 48
    first_beam: int = 16
    target_recall: float = 0.98
    audit_size: int = 512


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Group near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Rows are linked when the search finds a double-precision cosine similarity of at least ``threshold``; exact
    duplicates are always linked. ``component_id`` is the smallest id in the connected component (null only if all
    its ids are null), and rows with that id are kept. Null, zero and non-finite vectors match nothing. Shorter
    vectors are zero-padded; very long ones are used in full and reduce the shard size. Other columns are ignored,
    and empty input returns no rows.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"the threshold must lie between 0 and 1, not {threshold}")
    digest = struct(
        xxhash64("vector").alias("low"),
        xxhash64(lit(1), F.reverse("vector")).alias("high"),
    )
    df = vectors.select(id_col, vector_col).toDF("vec_id", "vector")
    df = df.withColumn("digest", when(is_valid_vector(col("vector")), digest))
    with workspace(vectors.sparkSession) as store:
        by_vector = df.filter(isnotnull("digest")).groupBy("digest", "vector")
        nodes = by_vector.agg(
            F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
        )
        nodes = store(nodes.withColumn("node", monotonically_increasing_id()), "nodes")
        matches = _search_all_shards(nodes, threshold, settings, store)
        roots = connected_components(
            matches.filter("node != parent").select("node", "parent"), store
        )
        linked = (
            nodes.join(
                matches.groupBy("node").agg(F.sum("links").alias("links")),
                "node",
                "left",
            )
            .join(roots, "node", "left")
            .selectExpr(
                "digest",
                "first_id",
                "nvl(parent, node) as root",
                "nvl(links, 0) + copies - 1 as n_links",
            )
        )
        linked = store(linked.filter("n_links > 0"), "linked")
        min_ids = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
        groups = materialize(
            lookup_join(linked, min_ids, ["root"]).select(
                "digest", "n_links", "component_id"
            ),
            "groups",
        )
    return (
        lookup_join(df.drop("vector"), groups, ["digest"])
        .selectExpr(
            "vec_id",
            "nvl(n_links, 0) as n_links",
            "nvl(component_id, vec_id) as component_id",
        )
        .withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
    )


def _search_all_shards(
    nodes: DataFrame, threshold: float, settings: GraphSettings, store: ScratchStore
) -> DataFrame:
    """For each shard pair and matched ``node``, return its match count (``links``) and a component ``parent``."""
    count, dimension = get_count_and_dimension(nodes)
    n_shards = max(
        compute_num_shards(count, dimension, settings.shard_size), MIN_SHARDS
    )
    search = _GraphSearch(threshold, dimension, settings)
    nodes = nodes.select("node", "copies", "vector", "digest.*").withColumn(
        "shard", shard_id(n_shards, "low")
    )
    ddl = f"{nodes.schema.toDDL()}, neighbours array<int>, clump int, beam int, recall double"
    graphs = store.in_steps(
        [map_shards(nodes, col("shard"), n_shards, search.build, ddl)],
        "graphs",
        ["shard"],
    )
    beam, recall = graphs.agg(F.max("beam"), F.min("recall")).first()
    log.info(
        "with beams of up to %s, the lowest audited recall of %d graphs is %s",
        beam,
        n_shards,
        recall,
    )
    shard_pairs = combinations_with_replacement(range(n_shards), 2)
    return map_shard_pairs(
        graphs, graphs, shard_pairs, search.meet, f"{EDGE_SCHEMA}, links bigint", store
    )


class _Shard:
    """In-memory shard. Rows are sorted by digest, which gives a pseudorandom but deterministic order."""

    def __init__(self, rows: pa.Table, dimension: int):
        self.rows = rows.sort_by([("high", "ascending"), ("low", "ascending")])
        self.units = normalize_rows(to_padded_matrix(self.rows["vector"], dimension))
        self.points = self.units.astype(np.float32)

    def __getitem__(self, column: str) -> np.ndarray:
        return self.rows[column].to_numpy()


@dataclass(frozen=True)
class _GraphSearch:
    """Executor-side logic for building a shard's index and searching a shard pair in both directions."""

    threshold: float
    width: int
    settings: GraphSettings

    def build(self, rows: pa.Table) -> Iterator[Columns]:
        shard = _Shard(rows, self.width)
        graph = HNSWIndex.build(
            shard.points, self.settings.degree, self.settings.build_beam
        )
        clusters = self._clumps(graph)
        audit = self._widen(
            graph,
            clusters,
            self._probes_at_threshold(shard.units),
            self.settings.first_beam,
        )
        neighbours = [
            np.concatenate([links[node] for links in graph.layers if node < len(links)])
            for node in range(len(rows))
        ]
        yield *shard.rows.columns, neighbours, clusters, *(
            np.full(len(rows), metric) for metric in audit
        )

    def meet(self, left_rows: pa.Table, right_rows: pa.Table) -> Iterator[Columns]:
        left = _Shard(left_rows, self.width)
        right = _Shard(right_rows, self.width)
        same_shard = left["shard"][0] == right["shard"][0]
        pairs = self._clumps_met(left, right)
        # Within a shard, each cluster is also paired with itself, regardless of the search results.
        reverse = (
            np.vstack([pairs, np.column_stack([left["clump"]] * 2)])
            if same_shard
            else self._clumps_met(right, left)
        )

        node_ids = np.union1d(left["node"], right["node"])
        left_indices = np.searchsorted(node_ids, left["node"])
        right_indices = np.searchsorted(node_ids, right["node"])
        copies, link_counts = np.zeros((2, len(node_ids)), np.int64)
        copies[left_indices], copies[right_indices] = left["copies"], right["copies"]
        sets = DisjointSets(len(node_ids))
        for src, dst in self._verified(
            left, right, np.unique(np.vstack([pairs, reverse[:, ::-1]]), axis=0)
        ):
            is_new = (src < dst) | ~same_shard
            src = left_indices[src[is_new]]
            dst = right_indices[dst[is_new]]
            np.add.at(link_counts, src, copies[dst])
            np.add.at(link_counts, dst, copies[src])
            sets.union(src, dst)
        yield node_ids[link_counts > 0], node_ids[sets.roots()][
            link_counts > 0
        ], link_counts[link_counts > 0]

    def _clumps(self, graph: HNSWIndex) -> np.ndarray:
        sets = DisjointSets(len(graph.points))
        for nodes in _blocks(np.arange(len(graph.points))):
            neighbours = graph.layers[0][nodes]
            row, column = np.nonzero(
                graph.cosines(graph.points[nodes], neighbours)
                >= self.threshold - _MARGIN
            )
            sets.union(nodes[row], neighbours[row, column])
        return sets.roots()

    def _audit_sample(self, points: np.ndarray) -> np.ndarray:
        """Sample at a fixed stride to avoid bias, since the earliest inserted nodes are the easiest to find."""
        return points[:: -(-len(points) // self.settings.audit_size)]

    def _probes_at_threshold(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Generate worst-case probes by rotating sampled vectors by the largest angle that still matches."""
        sample = self._audit_sample(unit_vectors)
        orthogonal = np.random.default_rng(0).standard_normal(sample.shape)
        orthogonal -= sample * np.einsum("ij,ij->i", orthogonal, sample)[:, None]
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), _MARGIN
        )
        return (
            self.threshold * sample + np.sqrt(1 - self.threshold**2) * orthogonal
        ).astype(np.float32)

    def _widen(
        self, graph: HNSWIndex, clusters: np.ndarray, probes: np.ndarray, beam: int
    ) -> tuple[int, float]:
        """Double the beam until it meets the target cluster recall or covers the shard; return its width and recall."""
        min_similarity = self.threshold - _MARGIN
        n_nodes = len(clusters)
        ground_truth = np.empty(0, np.int64)
        for nodes in _blocks(np.arange(n_nodes)):
            probe, column = np.nonzero(
                probes @ graph.points[nodes].T >= min_similarity + _MARGIN / 2
            )
            ground_truth = np.union1d(
                ground_truth, probe * n_nodes + clusters[nodes[column]]
            )
        while len(ground_truth):
            probe, node = graph.search(probes, beam, min_similarity)
            recall = np.isin(ground_truth, probe * n_nodes + clusters[node]).mean()
            if recall >= self.settings.target_recall or beam >= n_nodes:
                return beam, recall
            beam *= 2
        return beam, 1.0

    def _clumps_met(self, source: _Shard, target: _Shard) -> np.ndarray:
        """Query the ``target`` index with ``source`` vectors and return candidate (source, target) cluster pairs."""
        neighbours = target.rows["neighbours"].combine_chunks()
        links = neighbours.flatten().to_numpy().reshape(-1, 2 * self.settings.degree)
        levels = pc.list_value_length(neighbours).to_numpy() // links.shape[1]
        row_layers = spans(np.zeros_like(levels), levels)
        graph = HNSWIndex(
            target.points, [links[row_layers == layer] for layer in range(levels[0])]
        )

        beam, _ = self._widen(
            graph,
            target["clump"],
            self._audit_sample(source.points),
            int(target["beam"][0]),
        )
        query, node = graph.search(source.points, beam, self.threshold - _MARGIN)
        return np.column_stack([source["clump"][query], target["clump"][node]])

    def _verified(
        self, left: _Shard, right: _Shard, pairs: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Compare members of the sorted cluster ``pairs`` exactly, yielding matching row indices in bounded blocks."""
        left_members = _make_member_lookup(left["clump"])
        right_members = _make_member_lookup(right["clump"])
        clusters, starts = np.unique(pairs[:, 0], return_index=True)
        for cluster, candidates in zip(
            clusters[:, None], np.split(pairs[:, 1], starts[1:])
        ):
            for left_block, right_block in product(
                _blocks(left_members(cluster)), _blocks(right_members(candidates))
            ):
                row, column = np.nonzero(
                    left.units[left_block] @ right.units[right_block].T
                    >= self.threshold
                )
                yield left_block[row], right_block[column]


def _make_member_lookup(cluster_labels: np.ndarray):
    """Return a function that maps cluster ids to the indices of all their member nodes."""
    order = np.argsort(cluster_labels, kind="stable")
    sizes = np.bincount(cluster_labels)
    starts = lengths_to_offsets(sizes)
    return lambda clusters: order[spans(starts[clusters], sizes[clusters])]


def _blocks(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _ROW_BATCH_SIZE]
        for start in range(0, len(rows), _ROW_BATCH_SIZE)
    ]
