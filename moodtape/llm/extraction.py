"""The main text of web pages: their text blocks, as far as a decision tree takes them for content.

The tree is grown from a small table of labelled pages and applied as a native expression. Pages are
never shuffled.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    inline,
    lit,
    when,
    xxhash64,
)

from moodtape.functions.columns import ColumnOrName
from moodtape.llm.arrays import lengths_to_offsets
from moodtape.llm.html_blocks import BlockFeatures, extract_text_blocks
from moodtape.llm.tasks import map_text

_BLOCKS_SCHEMA = f"array<struct<text: string, {', '.join(f'{name}: double' for name in BlockFeatures._fields)}>>"


class Split(NamedTuple):
    """An inner node of a decision tree. A leaf is true for content and false for anything else."""

    feature: str
    threshold: float
    up_to: "Split | bool"
    above: "Split | bool"


class MainTextExtractor(NamedTuple):
    """Extracts with the decision ``tree``."""

    tree: Split | bool

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        html_col: str = "html",
        text_col: str = "text",
        max_pages: int = 2000,
        max_depth: int = 12,
        min_saving: float = 0.0004,
    ) -> Self:
        """Learn from at most ``max_pages`` pages, drawn by hash, whose main text is known.

        A block is content if it is a line of that text. Splits that put less than the share ``min_saving``
        of the blocks right are pruned. Rows with a null are ignored, and repeated ones count once. Without
        any block to learn from, or where the labels are tied, the extractor keeps everything.
        """
        pages = (
            labelled.select(html_col, text_col).toDF("html", "main").dropna().distinct()
        )
        blocks = (
            pages.orderBy(xxhash64("html"))
            .limit(max_pages)
            .select("main", inline(page_blocks("html")))
        )
        is_content = array_contains(F.split("main", "\n"), col("text"))
        *features, labels = (
            column.to_numpy()
            for column in blocks.select(*BlockFeatures._fields, is_content).toArrow()
        )
        return cls(fit_tree(np.column_stack(features), labels, max_depth, min_saving))

    def extract(self, html: ColumnOrName) -> Column:
        """The content blocks of the page in order, a line each; empty if it has none, is empty or is null.

        Nothing but the page, however long, plays a part. Repeated pages agree, and repeated blocks all stay.
        """
        content = F.filter(
            page_blocks(html), lambda block: _evaluate_tree(self.tree, block)
        )
        return array_join(content["text"], "\n")


def page_blocks(html: ColumnOrName) -> Column:
    """An array with the ``text`` and the ``Features`` of each block of a page."""
    return map_text(html, _extract_block_features, _BLOCKS_SCHEMA)


def _extract_block_features(pages: pa.Array) -> pa.Array:
    described = [
        extract_text_blocks(html) for html in pc.fill_null(pages, "").to_pylist()
    ]
    texts = pa.array([text for blocks in described for text, _ in blocks], pa.string())
    features = np.array(
        [row for blocks in described for _, row in blocks], float
    ).reshape(-1, len(BlockFeatures._fields))
    blocks = pa.StructArray.from_arrays(
        [texts, *features.T], ["text", *BlockFeatures._fields]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.array([len(page) for page in described])), blocks
    )


def _evaluate_tree(node: Split | bool, block: Column) -> Column:
    if isinstance(node, bool):
        return lit(node)
    is_low = block[node.feature] <= node.threshold
    return when(is_low, _evaluate_tree(node.up_to, block)).otherwise(
        _evaluate_tree(node.above, block)
    )


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_saving: float
) -> Split | bool:
    """One tree for all pages, every split of which comes from the labels."""
    return _grow_subtree(features, labels, max_depth, min_saving * len(labels))[0]


def _grow_subtree(
    features: np.ndarray, labels: np.ndarray, depth: int, split_cost: float
) -> tuple[Split | bool, float]:
    """A tree and its cost: its errors, and ``split_cost`` per split. It splits where Gini impurity falls most."""
    total, positive = len(labels), labels.sum()
    leaf = bool(2 * positive >= total), min(positive, total - positive)
    best = None
    lowest = positive * (total - positive) / max(total, 1)
    for feature, values in enumerate(features.T if depth and lowest else ()):
        distinct, place = np.unique(values, return_inverse=True)
        low = np.cumsum(np.bincount(place))[:-1]
        low_positive = np.cumsum(np.bincount(place, labels))[:-1]
        high = total - low
        high_positive = positive - low_positive
        impurity = (
            low_positive * (low - low_positive) / low
            + high_positive * (high - high_positive) / high
        )
        if impurity.min(initial=np.inf) < lowest:
            cut = impurity.argmin()
            best = (feature, float(distinct[cut : cut + 2].mean()))
            lowest = impurity[cut]
    if best is None:
        return leaf

    feature, threshold = best
    is_low = features[:, feature] <= threshold
    subtrees, costs = zip(
        *(
            _grow_subtree(features[side], labels[side], depth - 1, split_cost)
            for side in (is_low, ~is_low)
        )
    )
    split = (
        Split(BlockFeatures._fields[feature], threshold, *subtrees),
        sum(costs) + split_cost,
    )
    return min(leaf, split, key=lambda tree_and_cost: tree_and_cost[1])
