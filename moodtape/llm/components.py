"""Distributed connected components for graphs whose edges do not fit on a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, stack

from moodtape.llm.tasks import Columns, ScratchStore, map_shards, shard_id
from moodtape.operators.skew import lookup_join

EDGE_SCHEMA = "node bigint, parent bigint"


class DisjointSets:
    """Vectorized union-find over ``range(size)``. A set's root is its smallest member."""

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def find(self, members: np.ndarray) -> np.ndarray:
        roots = self._parent[members]
        while ((parents := self._parent[roots]) != roots).any():
            self._parent[roots] = self._parent[parents]
            roots = self._parent[roots]
        self._parent[members] = roots
        return roots

    def union(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.find(left), self.find(right)
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self._parent, np.maximum(left, right), np.minimum(left, right)
            )

    def roots(self) -> np.ndarray:
        return self.find(np.arange(len(self._parent)))

    def spanning_links(self, node_ids: np.ndarray) -> Columns:
        """Return an edge from each non-root member to its root. ``node_ids`` must be in ascending order."""
        parents = node_ids[self.roots()]
        return node_ids[parents != node_ids], parents[parents != node_ids]


def connected_components(
    links: DataFrame, store: ScratchStore, links_per_task: int = 250_000
) -> DataFrame:
    """Return each non-root ``node`` with the root (smallest node) of its component as ``parent``.

    ``links`` are edges from a ``node`` to a smaller ``parent``. A parent may have any number of edges, but a
    node should have only a few, as is the case when each search task reduces its matches to ``spanning_links``.
    Each iteration merges edges within a task, then halves the remaining paths by pointer jumping.
    """
    links = store(links, "links")
    n_tasks = links.count() // links_per_task + 1
    while True:
        links = store(
            map_shards(
                links,
                shard_id(n_tasks, "node"),
                n_tasks,
                _merge_components,
                EDGE_SCHEMA,
            ),
            "components",
        )
        if n_tasks == 1 or _has_converged(links):
            return links
        n_tasks = links.count() // links_per_task + 1
        ancestors = links.groupBy("node").agg(F.min("parent")).toDF("parent", "above")
        links = lookup_join(links, ancestors, ["parent"]).select(
            "node", coalesce("above", "parent").alias("parent")
        )


def _merge_components(links: pa.Table) -> Iterator[Columns]:
    node_ids, endpoints = np.unique(
        [links["node"].to_numpy(), links["parent"].to_numpy()], return_inverse=True
    )
    sets = DisjointSets(len(node_ids))
    sets.union(*endpoints.reshape(2, -1))
    yield sets.spanning_links(node_ids)


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = links.select(
        stack(lit(2), "node", lit(True), "parent", lit(False)).alias("name", "is_child")
    )
    return (
        endpoints.groupBy("name")
        .agg((F.max("is_child") & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
