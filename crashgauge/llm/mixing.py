"""Mix data sources to target weights using capped water-filling.

A word budget is allocated to sources by weight. Any allocation above ``max_epochs`` passes over its source is capped,
and the excess is redistributed by weight until no source exceeds its cap. Each document is then repeated once per full
epoch of its source. The remaining partial epoch is filled by sampling documents in a seeded random order.

Sources stay in a DataFrame and the ordering within each source is range-partitioned, so neither a million sources nor
one heavily skewed source ends up in a single task. Document text is only shuffled when the mix is applied.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashgauge.functions.chance import DEFAULT_SEED, random_bits
from crashgauge.llm.columns import unique_column_name, text_or_empty, word_count
from crashgauge.operators.basics import broadcast_if_small
from crashgauge.operators.ordered import with_running_totals
from crashgauge.sources.tables import scratch_table

MAX_EPOCHS = 3
WEIGHT_CYCLE = (5, 2, 1)

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
WeightingFunction = Callable[[DataFrame], DataFrame]


def _validate_weights(weights: Sequence[float]) -> list[float]:
    if not weights or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            f"weights must be finite and not negative, and there must be one at least: {weights}"
        )
    return list(map(float, weights))


def named_weights(weights: Mapping[str | None, float]) -> WeightingFunction:
    """Return a function that weights sources by name. None matches the null source; unlisted sources get weight 0."""
    values = _validate_weights(list(weights.values()))

    def assign_weights(sources: DataFrame) -> DataFrame:
        matches = (
            F.when(F.col("source").eqNullSafe(name), value)
            for name, value in zip(weights, values, strict=True)
        )
        return sources.withColumn("weight", F.coalesce(*matches, F.lit(0.0)))

    return assign_weights


def cycled_weights(weights: Sequence[float] = WEIGHT_CYCLE) -> WeightingFunction:
    """Return a function that assigns weights round-robin to sources sorted by code point, nulls last."""
    values = _validate_weights(weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = with_running_totals(
            sources.withColumn("one", F.lit(1)),
            [],
            [F.asc_nulls_last("source")],
            ["one"],
        )
        weight_index = ((F.col("one_so_far") - 1) % len(values)).cast("int")
        return numbered.select(
            *sources.columns, F.get(F.lit(values), weight_index).alias("weight")
        )

    return assign_weights


def water_fill(sources: DataFrame, budget_share: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` word count to a materialized DataFrame of ``source_size`` and ``weight``.

    The budget is ``budget_share`` times the total size. If it exceeds the combined caps, every source with a positive
    weight gets its cap.
    """
    cap = (F.col("source_size") * max_epochs).cast("double")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * level)
        total_size, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (total_size * budget_share - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = next_level


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightingFunction,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns ``doc_id``, ``source``, ``size`` (in words), ``source_size``, the source's ``target`` and ``copies``.

    Each source's word count is within half a document of its target, regardless of partitioning. Null is treated as a
    separate source. Documents without words get zero copies. Rows with the same source and id, including nulls, count
    as one document and their sizes are summed. Other columns are ignored.
    """
    if not (
        isinstance(max_epochs, int) and max_epochs >= 1 and 0 <= budget_share < math.inf
    ):
        raise ValueError(
            "max_epochs must be a whole number from 1, and budget_share finite and not negative"
        )
    doc_sizes = scratch_table(
        docs.groupBy("doc_id", F.col("source").cast("string").alias("source")).agg(
            F.sum(word_count(text_or_empty())).alias("size")
        )
    )
    source_weights = scratch_table(
        weight_fn(doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    )
    targets = water_fill(source_weights, budget_share, max_epochs).withColumnRenamed(
        "source", "target_source"
    )

    with_sort_key = doc_sizes.withColumn("draw", random_bits("mix", seed, ["doc_id"]))
    running_totals = with_running_totals(
        with_sort_key, ["source"], ["draw", "doc_id"], ["size"]
    )
    join_condition = F.col("source").eqNullSafe(F.col("target_source"))

    full_epochs = F.floor(F.try_divide("target", "source_size"))
    remainder = F.col("target") - full_epochs * F.col("source_size")
    in_partial_epoch = F.col("size_so_far") - F.col("size") / 2 < remainder
    copies = (
        F.when(F.col("size") > 0, full_epochs + in_partial_epoch.cast("int"))
        .otherwise(0)
        .cast("int")
    )
    with_targets = running_totals.join(
        broadcast_if_small(targets, bounded_by=source_weights), join_condition
    )
    return with_targets.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row according to its document's ``copies`` in the plan, preserving all columns."""
    plan_col = unique_column_name(docs, "planned")
    copy_col = unique_column_name(docs, "copy")
    selected = plan.filter("copies > 0").select(
        F.struct("doc_id", "source", "copies").alias(plan_col)
    )
    entry = F.col(plan_col)
    join_condition = F.col("doc_id").eqNullSafe(entry["doc_id"]) & F.col("source").cast(
        "string"
    ).eqNullSafe(entry["source"])
    # The plan grows with the corpus, so never broadcast it. A hash join on its narrow rows avoids sorting the texts.
    return (
        docs.join(selected.hint("shuffle_hash"), join_condition)
        .withColumn(copy_col, F.explode(F.sequence(F.lit(1), entry["copies"])))
        .drop(plan_col, copy_col)
    )
