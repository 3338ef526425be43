"""Score document quality with a linear-chain conditional random field (Lafferty et al., 2001).

The CRF labels each line good or bad from its own features and the features and labels of adjacent
lines. A document's quality is the length-weighted mean of its lines' marginal probabilities of being
good, which is the expected fraction of its text worth keeping.

Training cost is bounded by the example set. Scoring is one pass over the corpus without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postalmill.llm.blocks import (
    iter_blocks,
    map_texts,
    lengths_to_offsets,
    lengths_to_segment_ids,
    with_struct_fields,
)
from postalmill.llm.lines import compute_line_metrics
from postalmill.llm.training import Examples, minimize_adam

# Ratios of line metrics, as a mapping from denominator to numerators.
_RATIO_FEATURES = {
    "n_lines": ("n_dup_lines", "n_closed_lines"),
    "n_words": (
        "n_short_words",
        "n_letterless_words",
        "n_stutters",
        "n_echoes",
        "n_repeat_words",
    ),
    "word_chars": (
        "n_words",
        "n_letters",
        "n_capitals",
        "n_digits",
        "n_symbols",
        "n_exclamations",
    ),
}
_MAX_LOG_ODDS = 30.0


@dataclass(frozen=True)
class Lines:
    """Line counts per text, and the length and features of each line, in input order."""

    per_text: np.ndarray
    lengths: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "Lines":
        """Extract features for each line and its two neighbours, zero-filling missing neighbours."""
        text_ids, metrics = compute_line_metrics(texts)
        columns = [metrics["n_lines"], 1 / np.sqrt(metrics["n_words"])]
        for denominator, numerators in _RATIO_FEATURES.items():
            columns += [
                np.sqrt(metrics[numerator] / metrics[denominator])
                for numerator in numerators
            ]
        features = np.stack(columns, axis=1, dtype=np.float32)
        prev_features = (
            np.roll(features, 1, axis=0) * (np.diff(text_ids, prepend=-1) == 0)[:, None]
        )
        next_features = (
            np.roll(features, -1, axis=0) * (np.diff(text_ids, append=-1) == 0)[:, None]
        )
        line_counts = np.bincount(text_ids, minlength=len(texts))
        return cls(
            line_counts,
            metrics["word_chars"],
            np.hstack([features, prev_features, next_features]),
        )


@dataclass(frozen=True)
class LineModel:
    """CRF parameters: feature weights for the good label, and label transition scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(
        self, features: np.ndarray, chain_lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run forward-backward to get each line's P(good) and the expected transition counts."""
        log_odds = np.clip(
            (features * self.weights).sum(axis=1), -_MAX_LOG_ODDS, _MAX_LOG_ODDS
        )
        emissions = np.stack([np.ones(len(log_odds)), np.exp(log_odds)])
        offsets = lengths_to_offsets(chain_lengths)
        chain_ids = lengths_to_segment_ids(chain_lengths)
        n_before = np.arange(len(chain_ids)) - offsets[chain_ids]
        n_after = chain_lengths[chain_ids] - 1 - n_before
        transition_weights = np.exp(self.transitions)
        forward = _forward_messages(emissions, transition_weights, n_before)
        backward = _forward_messages(
            emissions[:, ::-1], transition_weights.T, n_after[::-1]
        )[:, ::-1]
        beliefs = forward * backward / emissions
        indices = np.flatnonzero(n_before)
        pair_beliefs = (
            forward[:, None, indices - 1]
            * transition_weights[:, :, None]
            * backward[None, :, indices]
        )
        return beliefs[1] / beliefs.sum(axis=0), (
            pair_beliefs / pair_beliefs.sum(axis=(0, 1))
        ).sum(axis=2)

    def score(self, texts: list[bytes]) -> pa.StructArray:
        """Return the `score` and `line_scores` of each text."""
        lines = Lines.of(texts)
        good_probs, _ = self.marginals(lines.features, lines.per_text)
        text_ids = lengths_to_segment_ids(lines.per_text)
        text_lengths = np.bincount(text_ids, lines.lengths, len(texts))
        scores = np.bincount(
            text_ids, good_probs * lines.lengths, len(texts)
        ) / np.maximum(text_lengths, 1)
        line_scores = pa.ListArray.from_arrays(
            lengths_to_offsets(lines.per_text), good_probs.astype(np.float32)
        )
        return pa.StructArray.from_arrays(
            [pa.array(scores), line_scores], ["score", "line_scores"]
        )


def score_quality(
    docs: DataFrame, model: LineModel, *, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Add `score`, `predicted` (0 or 1) and `line_scores` (one per non-blank line).

    A text without words scores 0. Duplicate rows are preserved.
    """
    schema = "struct<score: double, line_scores: array<float>>"
    scored = with_struct_fields(docs, map_texts(text, model.score, schema))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit_quality(
    examples: Examples, *, n_steps: int = 150, l2_penalty: float = 1e-4
) -> LineModel:
    """Fit the CRF by maximum likelihood, with each line inheriting its document's label.

    Labels never change within an example, so examples are concatenated in random pairs to provide
    label transitions. With no bad examples the model labels every line good; with only bad
    examples it labels every line bad.
    """
    permutation = np.random.default_rng(0).permutation(len(examples.texts))
    texts = pa.array(examples.texts, pa.large_binary()).take(permutation)
    line_batches = [Lines.of([])] + [
        Lines.of(block.to_pylist()) for block in iter_blocks(texts)
    ]
    features = np.concatenate([lines.features for lines in line_batches])
    line_counts = np.concatenate([lines.per_text for lines in line_batches])
    labels = np.repeat(examples.labels[permutation], line_counts)
    model = LineModel(np.zeros(features.shape[1]), np.zeros((2, 2)))
    if labels.all() or not labels.any():
        model.weights[0] = 10.0 if labels.all() else -10.0
        return model

    chain_lengths = np.add.reduceat(line_counts, np.arange(0, len(line_counts), 2))
    pair_starts = np.flatnonzero(np.diff(lengths_to_segment_ids(chain_lengths)) == 0)
    observed_pairs = np.bincount(
        2 * labels[pair_starts] + labels[pair_starts + 1], minlength=4
    ).reshape(2, 2)

    def compute_gradients() -> list[np.ndarray]:
        good_probs, expected_pairs = model.marginals(features, chain_lengths)
        return [
            (good_probs - labels) @ features / len(labels) + l2_penalty * model.weights,
            (expected_pairs - observed_pairs) / len(labels)
            + l2_penalty * model.transitions,
        ]

    minimize_adam(
        [model.weights, model.transitions], compute_gradients, n_steps, rate=0.3
    )
    return model


def _forward_messages(
    emissions: np.ndarray, transition_weights: np.ndarray, n_before: np.ndarray
) -> np.ndarray:
    """Compute each line's label weights given its chain up to and including that line.

    The forward recursion is a cumulative product of 2 x 2 matrices. A parallel prefix scan computes
    it in log(n) vectorized steps for n lines.
    """
    products = np.where(n_before > 0, transition_weights[:, :, None], 1.0) * emissions
    span = 1
    while len(indices := np.flatnonzero(n_before >= span)):
        left = products.take(indices - span, axis=2)
        right = products.take(indices, axis=2)
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[:, :, indices] = combined / combined.sum(axis=(0, 1))
        span *= 2
    return products[0]
