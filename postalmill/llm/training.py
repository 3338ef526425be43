"""Shared classifier training utilities: bounded sampling of labeled texts and an Adam optimizer."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postalmill.llm.blocks import to_utf8
from postalmill.operators.joins import union_all
from postalmill.sources.batches import materialize

MAX_ROWS_PER_LABEL = 3_000
MAX_BYTES_PER_LABEL = 8 << 20


class Examples(NamedTuple):
    """Untruncated UTF-8 texts and their binary labels (0 or 1)."""

    texts: list[bytes]
    labels: np.ndarray


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    *,
    key: str = "doc_id",
    text: str = "text",
    max_rows_per_label: int = MAX_ROWS_PER_LABEL,
    max_bytes_per_label: int = MAX_BYTES_PER_LABEL,
    seed: int = 0,
) -> Examples:
    """Collect a deterministic sample of labeled texts, with per-label row and byte limits.

    These limits bound all data that is broadcast or collected. Null keys, empty texts and labels
    other than 0 and 1 are unusable for training and are skipped, as is any text larger than a
    quarter of the byte limit. Duplicate keys and duplicate texts count once per label.
    """
    labeled = labels.select(
        F.col(key).alias("key"), F.col(label).cast("int").alias("label")
    )
    labeled = (
        labeled.dropna().distinct().withColumn("draw", F.xxhash64("key", F.lit(seed)))
    )
    sampled_keys = union_all(
        labeled.where(F.col("label") == value)
        .orderBy("draw", "key")
        .limit(max_rows_per_label)
        for value in (0, 1)
    )
    texts = docs.select(F.col(key).alias("key"), to_utf8(text).alias("text"))
    joined = texts.join(F.broadcast(sampled_keys), "key").withColumn(
        "size", F.length("text")
    )
    eligible = joined.where(F.col("size").between(1, max_bytes_per_label // 4))
    candidates = materialize(
        eligible.withColumn("serial", F.monotonically_increasing_id())
    ).read()

    shortest = F.min(F.struct("size", F.xxhash64("text"), "serial")).alias("first")
    sizes = candidates.groupBy("label", "draw").agg(shortest)
    running_bytes = F.sum("first.size").over(
        Window.partitionBy("label").orderBy("draw")
    )
    in_budget = sizes.withColumn("spent", running_bytes).where(
        F.col("spent") <= max_bytes_per_label
    )
    selected = candidates.join(F.broadcast(in_budget.select("first.serial")), "serial")
    rows = sorted(selected.select("draw", "label", "text").collect())
    distinct = dict.fromkeys((bytes(row.text), row.label) for row in rows)
    return Examples(
        [t for t, _ in distinct], np.array([y for _, y in distinct], dtype=np.int64)
    )


def minimize_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    n_steps: int,
    rate: float,
) -> None:
    """Minimize in place with Adam (Kingma and Ba, 2015) and linear learning rate decay to zero."""
    first_moments = [np.zeros_like(param) for param in parameters]
    second_moments = [np.zeros_like(param) for param in parameters]
    for step in range(1, n_steps + 1):
        step_size = (
            rate
            * (1 - (step - 1) / n_steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, m, v, gradient in zip(
            parameters, first_moments, second_moments, gradient_fn()
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-12)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))
