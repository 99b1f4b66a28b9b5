"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker 1989).

Each source queues its documents in shuffled order, once per allowed repeat. A document's virtual finish
time is (cumulative word count of its source, including the document) / (source weight). All queues are
merged by finish time and truncated at the budget. Once a source is exhausted or reaches its target, the
remaining budget is split among the other sources by weight. The document at which a source reaches its
target, or the mix reaches its budget, is partially allocated.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from moodtape.llm.addresses import address, ensure_addressable, replicate_rows
from moodtape.llm.tasks import ScratchStore, workspace
from moodtape.llm.totals import running_totals_by_hash, running_totals_in_order
from moodtape.operators.skew import lookup_join
from moodtape.session import materialize

_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``budget`` times the corpus word count, using each document at most ``max_repeats`` times.

    ``weights`` is either a mapping by source, where omitted sources get weight 0, or a sequence assigned
    round-robin to the sources in code point order, nulls last. ``seed`` determines the shuffle order.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 1
    seed: int = 0

    def __post_init__(self):
        values = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(values) < 0 or self.budget < 0 or self.max_repeats < 1:
            raise ValueError(
                "a mix needs weights and a budget of 0 or more, and at least one repeat"
            )


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute the number of words allocated to each row, including duplicate rows.

    The output columns are ``doc_id``, ``size``, ``source_size``, ``target`` (per source), ``taken`` (allocated
    words), ``copies`` (rounded to the nearest integer), and ``source``. Allocations sum to the budget and, up to
    rounding, to each target. Null is treated as a regular source; a null or blank text has size 0 and is never
    selected. Ties in finish time are broken by source order, so the result is deterministic. Texts are counted in
    full regardless of length, other columns are ignored, and empty input returns no rows.
    """
    return _build_plan(
        ensure_addressable(docs), config, id_col, text_col, source_col
    ).drop("address")


def mix_documents(
    docs: DataFrame,
    config: MixConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Replicate each row, with all columns, by its ``copies`` count from ``plan_mix``. Texts are never truncated."""
    docs = ensure_addressable(docs)
    return replicate_rows(
        docs,
        _build_plan(docs, config, id_col, text_col, source_col).select(
            "address", "copies"
        ),
    )


def _build_plan(
    docs: DataFrame, config: MixConfig, id_col: str, text_col: str, source_col: str
) -> DataFrame:
    sizes = docs.select(
        address(docs),
        col(id_col).alias("doc_id"),
        # Wrap the source in a struct to make the join key null-safe.
        struct(col(source_col).alias("source")).alias("queue"),
        zeroifnull(regexp_count(text_col, lit(_WORD))).cast("long").alias("size"),
        xxhash64(lit(config.seed), id_col, text_col).alias("draw"),
    )
    with workspace(docs.sparkSession) as store:
        sizes = store(sizes, "sizes")
        sources, budget = _source_targets(sizes, config, store)
        queued = lookup_join(sizes, store(sources, "sources"), ["queue"])
        running_total = col("repeat") * col("source_size") + col("queued")
        words_in_quota = _amount_within_limit(col("quota"), running_total, col("size"))
        finish_time = try_divide(
            when(words_in_quota > 0, least(running_total, "quota")).otherwise(
                running_total
            ),
            "weight",
        )
        queue_entries = (
            running_totals_by_hash(queued, "queue", ["address"], queued=col("size"))
            .withColumn(
                "repeat", explode(sequence(lit(0), lit(config.max_repeats - 1)))
            )
            .withColumns({"finish": finish_time, "offered": words_in_quota})
            .drop("queued", "repeat", "weight", "quota")
        )
        # Blank texts and zero-weight sources tie on finish time; the draw hash spreads them across range partitions.
        merged = running_totals_in_order(
            queue_entries, ["finish", "place", "draw"], store, spent=col("offered")
        )
        allocated_words = F.sum(
            _amount_within_limit(lit(round(budget)), col("spent"), col("offered"))
        )
        doc_cols = ["address", "doc_id", "size", "source_size", "target"]
        plan = merged.groupBy(*doc_cols, "queue").agg(allocated_words.alias("taken"))
        copies_expr = "if(size = 0, 0, (2 * taken + size) div (2 * size)) as copies"
        return materialize(
            plan.selectExpr(*doc_cols, "taken", copies_expr, "queue.source"), "mix"
        )


def _amount_within_limit(limit: Column, total: Column, amount: Column) -> Column:
    """Return the part of ``amount`` that fits within ``limit``, given a running ``total`` that includes it."""
    return greatest(least(amount, limit - total + amount), lit(0))


def _source_targets(
    sizes: DataFrame, config: MixConfig, store: ScratchStore
) -> tuple[DataFrame, float]:
    """Return each queue's ``place``, ``source_size``, ``weight``, ``target`` and integer ``quota``, and the budget."""
    sources = store(
        sizes.groupBy("queue").agg(F.sum("size").alias("source_size")), "source-sizes"
    )
    sources = running_totals_in_order(
        sources, [asc_nulls_last("queue.source")], store, place=lit(1)
    )
    sources = sources.withColumn("weight", _source_weight(config.weights))
    weight = col("weight")
    capacity = when(weight > 0, col("source_size") * config.max_repeats).otherwise(0)
    exhaustion_time = try_divide(capacity, weight)
    sources = running_totals_in_order(
        sources,
        [exhaustion_time, "place"],
        store,
        weight_gone=weight,
        supplied=capacity,
    )
    total_words, total_weight = sources.agg(
        zeroifnull(F.sum("source_size")), zeroifnull(F.sum(weight))
    ).first()
    budget = config.budget * total_words

    # For each source, compute the virtual time at which the budget is reached if only the preceding sources are
    # exhausted. An incorrect assumption always overestimates capacity, so the maximum is the true end time.
    candidate_end = try_divide(
        budget - col("supplied") + capacity, total_weight - col("weight_gone") + weight
    )
    (end_time,) = (
        sources.filter(weight > 0).agg(zeroifnull(F.max(candidate_end))).first()
    )
    target = least(capacity.cast("double"), weight * end_time)
    target_cols = target.alias("target"), ceil(F.round(target, 6)).alias("quota")
    return sources.select("queue", "place", "source_size", weight, *target_cols), budget


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        cases = [
            when(col("queue.source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return coalesce(*cases, lit(0.0))
    return lit([float(weight) for weight in weights])[
        ((col("place") - 1) % len(weights)).cast("int")
    ]
