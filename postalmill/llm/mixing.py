"""Mix sources to target weights using weighted fair queueing (Demers et al., 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
its queue's inclusive cumulative token count divided by the source's weight. Queues are merged by
finish time and truncated at the budget. Every prefix of the mix therefore follows the weights, and
an exhausted source's shortfall is redistributed to the others in proportion to their weights.

Only ids and sizes are sorted, using range partitioning, so no source has to fit in one task. Weights
are a DataFrame of `source` and `weight`. Null is a valid source, and sources without a positive
weight are excluded. Rows with the same `doc_id` (including null) and `source` are selected as a unit.
"""

from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postalmill.llm.totals import with_exclusive_prefix_sum
from postalmill.operators.joins import salted_join
from postalmill.sources.batches import materialize

KEY_COLUMNS = ("doc_id", "source")


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace. Returns 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float,
    *,
    max_epochs: int = 1,
    seed: int = 0
) -> DataFrame:
    """Select whole documents from (`doc_id`, `source`, `size`) until the budget is reached.

    Returns one row per selected occurrence: `doc_id`, `source`, `epoch` and `mix_offset`, the number
    of preceding tokens in the mix. The last document is included if at least half of it fits. A null
    size counts as 0. A seeded hash breaks ties, so row order and partitioning do not affect the plan.
    """
    documents = sizes.groupBy(*KEY_COLUMNS).agg(
        F.coalesce(F.sum("size"), F.lit(0)).alias("size")
    )
    weighted = salted_join(
        documents,
        _sum_positive_weights(weights),
        ["source"],
        "inner",
        nulls_equal=True,
        keys_like=sizes,
    )
    epochs = F.lit(list(range(max_epochs))).cast("array<int>")
    queued = weighted.withColumn("epoch", F.explode(epochs))
    queued = queued.withColumn("draw", F.xxhash64("doc_id", "epoch", F.lit(seed)))
    size = F.col("size")
    queue_order = ["epoch", "draw", "doc_id"]
    queued = with_exclusive_prefix_sum(
        queued, "ahead", size, queue_order, group=["source"]
    )
    scheduled = queued.withColumn("finish", (F.col("ahead") + size) / F.col("weight"))
    merged = with_exclusive_prefix_sum(
        scheduled.drop("ahead", "weight"),
        "mix_offset",
        size,
        ["finish", *queue_order, "source"],
    )
    selected = merged.where(F.col("mix_offset") + size / 2 <= budget)
    return selected.select(*KEY_COLUMNS, "epoch", "mix_offset")


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row once per occurrence in the plan, with the plan's non-key columns added."""
    plan_cols = [name for name in plan.columns if name not in KEY_COLUMNS]
    return salted_join(
        docs.drop(*plan_cols), plan, KEY_COLUMNS, "inner", nulls_equal=True
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, *, max_epochs: int = 1
) -> DataFrame:
    """Return `source`, `source_size` and `target`, the allocation if documents could be split.

    Uses water-filling: the budget is allocated by weight, and any excess over `max_epochs` times a
    source's size is redistributed until all sources fit. A budget above total capacity is not met.
    """
    totals = sizes.groupBy("source").agg(
        F.coalesce(F.sum("size"), F.lit(0)).alias("source_size")
    )
    weighted = salted_join(
        totals, _sum_positive_weights(weights), ["source"], nulls_equal=True
    )
    sources = materialize(weighted).read()
    weight = F.col("weight")
    capacity = max_epochs * F.col("source_size").cast("double")
    level, next_level = -1.0, 0.0
    while level < next_level < inf:
        level = next_level
        is_exhausted = capacity <= weight * level
        exhausted_tokens, active_weight = sources.agg(
            F.sum(F.when(is_exhausted, capacity)), F.sum(F.when(~is_exhausted, weight))
        ).first()
        next_level = (
            (budget - (exhausted_tokens or 0)) / active_weight if active_weight else inf
        )
    target = F.when(weight.isNull(), 0.0).otherwise(
        F.least(capacity, weight * next_level)
    )
    return sources.select("source", "source_size", target.alias("target"))


def _sum_positive_weights(weights: DataFrame) -> DataFrame:
    """Sum the weights per source and keep only sources with a positive total."""
    summed = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    return materialize(summed.where(F.col("weight") > 0)).read()
