"""Bag-of-subwords toxicity classifier (Joulin et al., 2017; Bojanowski et al., 2017).

Each word is split into character n-grams. A text's embedding is the mean of its n-gram embeddings,
and a linear softmax layer converts it to a probability. A misspelling unseen in training shares
most of its n-grams with the original word, so it gets a similar score.

Training cost is bounded by the sample size. Scoring is one pass over the corpus without a shuffle.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postalmill.llm.blocks import (
    BLOCK_BYTES,
    iter_blocks,
    map_texts,
    lengths_to_segment_ids,
)
from postalmill.llm.training import Examples, minimize_adam, sigmoid

MIN_GRAM, MAX_GRAM = 3, 7
BUCKET_BITS = 22
# Texts with fewer n-grams are zero-padded so that a single n-gram cannot dominate the score.
MIN_BAG_SIZE = 1_000

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# A predictive n-gram is about 1/1000 of a text's n-grams, so this keeps embeddings near unit norm.
_GAIN = 1000.0
_MIN_LOG_RATIO = 0.3


@dataclass(frozen=True)
class SubwordModel:
    """Embeddings for the n-grams that hash to `buckets`, with a softmax over labels 0 and 1.

    All other n-grams map to the zero vector.
    """

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @cached_property
    def leanings(self) -> np.ndarray:
        """Log odds per bucket. Mean pooling and the output layer are linear, so they commute."""
        log_odds = np.zeros(1 << BUCKET_BITS, np.float32)
        log_odds[self.buckets] = self.vectors @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        return log_odds

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        totals, counts = np.zeros((2, len(texts)))
        for text_ids, buckets in hash_subwords(texts):
            totals += np.bincount(text_ids, self.leanings[buckets], len(texts))
            counts += np.bincount(text_ids, minlength=len(texts))
        return sigmoid(
            totals / np.maximum(counts, MIN_BAG_SIZE) + self.bias[1] - self.bias[0]
        )


def score_toxicity(
    docs: DataFrame, model: SubwordModel, *, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Add `score`, the probability that the whole text is toxic, and `predicted`, 0 or 1.

    A text without letters or digits has a zero embedding, so its score depends only on the bias.
    Rows are scored independently, and duplicates are preserved.
    """
    score = map_texts(text, lambda texts: pa.array(model.score(texts)), "double")
    scored = docs.withColumn("score", score)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: SubwordModel, *, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, with their columns unchanged."""
    return docs.where(
        map_texts(text, lambda t: pa.array(model.score(t) < threshold), "boolean")
    )


def fit_toxicity(
    examples: Examples,
    *,
    n_dimensions: int = 8,
    n_steps: int = 300,
    sparsity: float = 1e-3,
    seed: int = 0,
) -> SubwordModel:
    """Jointly train the subword embeddings and softmax layer with balanced class weights.

    Only n-grams associated with toxic examples get an embedding, so benign padding can dilute
    toxic content but never cancel it. `sparsity` penalizes each embedding's norm, more heavily for
    weakly associated n-grams. Every text scores near 0 if there are no toxic examples, and near 1
    if all examples are toxic.
    """
    labels = examples.labels
    class_counts = np.bincount(labels, minlength=2)
    rng = np.random.default_rng(seed)
    weights = rng.normal(0, n_dimensions**-0.5, (n_dimensions, 2))
    if not class_counts.all():
        bias = np.array([0.0, 10.0 if class_counts[1] else -10.0])
        return SubwordModel(
            np.zeros(0, np.int64), np.zeros((0, n_dimensions)), weights, bias
        )

    buckets, log_ratios = _select_toxic_subwords(examples)
    rows, columns, frequencies = _build_ngram_matrix(examples.texts, buckets)
    # A float32 layout with one row per dimension speeds up passes over all embeddings.
    vectors = rng.normal(0, 1e-3, (n_dimensions, len(buckets))).astype(np.float32)
    penalty = (3 * sparsity / log_ratios**2).astype(np.float32)
    # A softmax over two labels depends only on the difference of their logits.
    bias, contrast = np.array([1.0, -1.0]), np.array([-1.0, 1.0])

    def compute_gradients() -> list[np.ndarray]:
        direction = (weights @ contrast).astype(np.float32)
        logits = _sparse_product(
            rows, columns, frequencies, direction @ vectors, len(labels)
        )
        errors = (sigmoid(bias @ contrast + _GAIN * logits) - labels) / (
            2 * class_counts[labels]
        )
        bucket_gradients = _GAIN * _sparse_product(
            columns, rows, frequencies, errors, len(buckets)
        )
        norms = np.linalg.norm(vectors, axis=0)
        return [
            np.outer(direction, bucket_gradients)
            + vectors * (penalty / (norms + 1e-3)),
            np.outer(vectors @ bucket_gradients, contrast) + sparsity * weights,
            errors.sum() * contrast,
        ]

    minimize_adam([vectors, weights, bias], compute_gradients, n_steps, rate=0.03)
    return SubwordModel(buckets, _GAIN * vectors.T, weights, bias)


def hash_subwords(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash bucket of every character n-gram, in chunks of bounded size.

    Words are lowercased runs of letters and digits. Both word boundaries count as characters.
    """
    decoded = (text.decode(errors="replace") for text in texts)
    padded = [f" {unicodedata.normalize('NFKC', text).lower()} " for text in decoded]
    characters = np.frombuffer("".join(padded).encode("utf-32-le"), "<U1")
    text_ids = lengths_to_segment_ids([len(text) for text in padded])
    for start in range(0, len(characters), BLOCK_BYTES):
        chunk = characters[start : start + BLOCK_BYTES + MAX_GRAM]
        n = min(BLOCK_BYTES, len(chunk))
        in_word = np.pad(np.strings.isalnum(chunk), (0, MAX_GRAM))
        codes = np.where(
            in_word, np.pad(chunk.view("<u4"), (0, MAX_GRAM)), np.uint32(32)
        )
        hashes = codes[:n] * _HASH_MULTIPLIER
        is_valid = np.ones(n, bool)
        for offset in range(1, MAX_GRAM):
            hashes = (
                hashes ^ (hashes >> 15) ^ codes[offset : offset + n]
            ) * _HASH_MULTIPLIER
            if offset + 1 >= MIN_GRAM:
                positions = np.flatnonzero(is_valid)
                yield text_ids[start + positions], hashes[positions] >> (
                    32 - BUCKET_BITS
                )
            is_valid &= in_word[offset : offset + n]


def _count_subwords(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the distinct (text index, bucket) pairs and their counts, one block at a time."""
    offset = 0
    for block in iter_blocks(pa.array(texts, pa.large_binary())):
        chunks = hash_subwords(block.to_pylist())
        pairs = np.concatenate(
            [(ids.astype(np.int64) << BUCKET_BITS) | b for ids, b in chunks]
        )
        pairs, counts = np.unique(pairs, return_counts=True)
        yield offset + (pairs >> BUCKET_BITS), pairs & ((1 << BUCKET_BITS) - 1), counts
        offset += len(block)


def _select_toxic_subwords(examples: Examples) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets overrepresented in toxic texts and their log frequency ratios."""
    doc_freq = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for rows, buckets, _ in _count_subwords(examples.texts):
        np.add.at(
            doc_freq.reshape(-1),
            (examples.labels[rows] << BUCKET_BITS) | buckets,
            np.int32(1),
        )
    buckets = np.flatnonzero(doc_freq[1])
    base_rates = (doc_freq.sum(axis=1, keepdims=True) + 1) / (doc_freq.sum() + 2)
    smoothed_counts = doc_freq[:, buckets] + base_rates
    log_lift = np.log(smoothed_counts / (base_rates * smoothed_counts.sum(axis=0)))
    log_ratios = log_lift[1] - log_lift[0]
    is_selected = log_ratios > _MIN_LOG_RATIO
    return buckets[is_selected], log_ratios[is_selected]


def _build_ngram_matrix(
    texts: list[bytes], buckets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build a sparse COO matrix of each selected bucket's relative frequency in each text."""
    bucket_to_column = np.full(1 << BUCKET_BITS, -1, np.int32)
    bucket_to_column[buckets] = np.arange(len(buckets))
    entries = []
    for rows, block_buckets, counts in _count_subwords(texts):
        frequencies = counts / np.maximum(np.bincount(rows, counts)[rows], MIN_BAG_SIZE)
        columns = bucket_to_column[block_buckets]
        entries.append(
            [values[columns >= 0] for values in (rows, columns, frequencies)]
        )
    return tuple(map(np.concatenate, zip(*entries)))


def _sparse_product(
    rows, columns, values, dense: np.ndarray, n_rows: int
) -> np.ndarray:
    return np.bincount(rows, values * dense[columns], n_rows).astype(np.float32)
