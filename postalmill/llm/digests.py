"""Similarity digests built from statistically improbable byte windows (Roussev, 2010).

Each window is ranked by how rare its entropy is in the corpus. The rarest window in each run of
consecutive windows scores a point, and windows with enough points become features. Selection depends
only on nearby bytes, so a passage has the same features at any offset. Features are inserted into a
chain of small Bloom filters, and similarity is the filters' bit overlap beyond that due to chance.

Digests are comparable only if built with the same ranks. Text is never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from postalmill.llm.blocks import (
    BLOCK_BYTES,
    iter_blocks,
    nondeterministic_arrow_udf,
    map_texts,
    lengths_to_offsets,
    to_utf8,
)

# Bytes per window, and also windows per run. Must be a power of two.
WINDOW_SIZE = 32
MIN_POINTS = 8
N_ENTROPY_LEVELS = 1000

FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

# This byte never occurs in valid UTF-8.
_PADDING = b"\xff"
_POSITION_BITS = 20
# c log c for each count c of a byte value, in fixed point so that rolling sums do not drift.
_ENTROPY_TERMS = np.rint(
    [count * np.log2(max(count, 1)) * 1024 for count in range(WINDOW_SIZE + 1)]
).astype(int)


def fit_rarity(docs: DataFrame, *, text: str = "text") -> np.ndarray:
    """Rank entropy levels by their window count across the corpus, rarest first.

    Ties are broken by higher entropy, so an empty corpus is ranked by entropy alone. Levels below
    10% of the maximum rank last, because separator lines and padding match across unrelated texts.
    """

    def count_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_ENTROPY_LEVELS, np.int64)
        for block in (
            block for batch in batches for block in iter_blocks(batch.column(0))
        ):
            data, is_valid_window, _ = _concat_with_padding(block.to_pylist())
            for start in range(0, len(is_valid_window), BLOCK_BYTES):
                mask = is_valid_window[start : start + BLOCK_BYTES]
                levels = entropy_levels(
                    data[start : start + len(mask) + WINDOW_SIZE - 1]
                )
                counts += np.bincount(levels[mask], minlength=N_ENTROPY_LEVELS)
        seen_levels = np.flatnonzero(counts)
        yield pa.record_batch({"level": seen_levels, "n": counts[seen_levels]})

    partial_counts = docs.select(to_utf8(text)).mapInArrow(
        count_levels, "level bigint, n bigint"
    )
    counts = dict(partial_counts.groupBy("level").sum("n").collect())

    def sort_key(level: int) -> tuple:
        return level < N_ENTROPY_LEVELS // 10, counts.get(level, 0), -level

    return np.argsort(sorted(range(N_ENTROPY_LEVELS), key=sort_key)).astype(np.int32)


def digest(text: Column | str, rarity: np.ndarray) -> Column:
    """Compute a text's chain of Bloom filters, as binary. Equal texts have equal digests.

    A text shorter than one window, including an empty or null one, is treated as a single feature.
    """
    return map_texts(text, lambda texts: digest_texts(texts, rarity), "binary")


def digest_similarity(first: Column | str, second: Column | str) -> Column:
    """Score digest similarity: 1 if equal, near 0 for unrelated texts, 0 if either is null."""

    def compare_batch(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(map(compare, left.to_pylist(), right.to_pylist()), pa.float64())

    return nondeterministic_arrow_udf(compare_batch, "double")(first, second)


def digest_texts(texts: list[bytes], rarity: np.ndarray) -> pa.Array:
    """Compute digests for a block of texts. Features are deduplicated within each text."""
    data, is_valid_window, text_offsets = _concat_with_padding(texts)
    offsets = np.concatenate(
        list(_select_feature_offsets(data, is_valid_window, rarity))
    )
    text_ids = np.searchsorted(text_offsets, offsets, "right") - 1
    hashes = _hash_windows(data, offsets)
    _, first_indices = np.unique(hashes + text_ids.astype(np.uint64), return_index=True)
    first_indices.sort()
    text_ids = text_ids[first_indices]
    hashes = hashes[first_indices]

    n_features = np.bincount(text_ids, minlength=len(texts))
    chain_offsets = lengths_to_offsets(-(-n_features // FEATURES_PER_FILTER))
    ordinals = np.arange(len(text_ids)) - lengths_to_offsets(n_features)[text_ids]
    filter_ids = chain_offsets[text_ids] + ordinals // FEATURES_PER_FILTER
    bits = np.zeros((chain_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_indices = np.divmod(hashes, np.uint64(FILTER_BITS))
        bits[filter_ids, bit_indices] = True
    return pa.array(
        [
            chain.tobytes()
            for chain in np.split(np.packbits(bits, 1), chain_offsets[1:-1])
        ]
    )


def compare(first: bytes | None, second: bytes | None) -> float:
    """Return the mean best-match score over both digests' filters, weighted by set bits.

    A filter's score against one in the other digest is the fraction of its set bits found there,
    corrected for chance overlap.
    """
    if not first or not second:
        return 0.0
    left, right = (
        np.frombuffer(chain, np.uint64).reshape(-1, FILTER_BITS // 64)
        for chain in sorted((first, second), key=len)
    )
    left_bits, right_bits = (
        np.bitwise_count(chain).sum(1, float) for chain in (left, right)
    )
    left_total, right_best = 0.0, np.zeros(len(right))
    for bloom, n_bits in zip(left, left_bits):
        excess_overlap = (
            np.bitwise_count(bloom & right).sum(1, float) * FILTER_BITS
            - n_bits * right_bits
        )
        left_total += (excess_overlap / (FILTER_BITS - right_bits)).max(initial=0)
        right_best = np.maximum(right_best, excess_overlap / (FILTER_BITS - n_bits))
    return float((left_total + right_best.sum()) / (left_bits.sum() + right_bits.sum()))


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Compute the Shannon entropy of each byte window, quantized to `N_ENTROPY_LEVELS`.

    Uses a rolling update: when a byte enters or leaves a window, the change in entropy depends only
    on how many other bytes in the window have the same value.
    """
    equal_before, equal_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW_SIZE):
        equal = (data[distance:] == data[:-distance]).view(np.uint8)
        equal_before[distance:] += equal
        equal_after[:-distance] += equal
    term_deltas = np.diff(_ENTROPY_TERMS).astype(np.int32)
    deltas = term_deltas.take(equal_before)
    deltas[WINDOW_SIZE:] -= term_deltas.take(equal_after[:-WINDOW_SIZE])
    term_sums = np.cumsum(deltas, dtype=np.int32)[WINDOW_SIZE - 1 :]
    max_sum = int(_ENTROPY_TERMS[-1])
    return (max_sum - term_sums) * (N_ENTROPY_LEVELS - 1) // max_sum


def _concat_with_padding(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the padded, concatenated bytes, a mask of windows within one text, and text offsets."""
    padded = [text.ljust(WINDOW_SIZE, _PADDING) for text in texts]
    data = np.frombuffer(
        b"".join([_PADDING * WINDOW_SIZE, *padded, _PADDING * WINDOW_SIZE]), np.uint8
    )
    text_offsets = WINDOW_SIZE + lengths_to_offsets([len(text) for text in padded])
    is_valid_window = np.ones(text_offsets[-1], bool)
    is_valid_window[0] = is_valid_window[
        text_offsets[:, None] - np.arange(1, WINDOW_SIZE)
    ] = False
    return data, is_valid_window, text_offsets


def _select_feature_offsets(
    data: np.ndarray, is_valid_window: np.ndarray, rarity: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the start offsets of the features. A run never includes windows from two texts."""
    for start in range(0, len(is_valid_window) - WINDOW_SIZE, BLOCK_BYTES):
        mask = is_valid_window[start : start + BLOCK_BYTES + 2 * WINDOW_SIZE]
        levels = entropy_levels(data[start : start + len(mask) + WINDOW_SIZE - 1])
        ranks = np.where(mask, rarity.take(levels), N_ENTROPY_LEVELS)
        minima = ranks << _POSITION_BITS | np.arange(len(mask), dtype=np.int32)
        for span in (1 << power for power in range(WINDOW_SIZE.bit_length() - 1)):
            minima = np.minimum(minima[:-span], minima[span:])
        # A window's points come from consecutive runs, so comparing the first and last is enough.
        shifted = minima[MIN_POINTS - 1 :]
        offsets = np.unique(
            shifted[shifted == minima[: len(shifted)]] & ((1 << _POSITION_BITS) - 1)
        )
        yield start + offsets[
            (offsets >= WINDOW_SIZE) & (offsets < WINDOW_SIZE + BLOCK_BYTES)
        ]


def _hash_windows(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(offsets), np.uint64)
    for word in sliding_window_view(data, WINDOW_SIZE)[offsets].view("<u8").T:
        # The multipliers come from the SplitMix64 generator.
        hashes = (hashes ^ word) * np.uint64(0xBF58476D1CE4E5B9)
        hashes = (hashes ^ hashes >> 27) * np.uint64(0x94D049BB133111EB)
        hashes ^= hashes >> 31
    return hashes
