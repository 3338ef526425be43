"""Trigram similarity join using MinHash LSH for candidate generation, then exact verification."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postalmill.operators.joins import disable_broadcast, splittable_join
from postalmill.sources.batches import materialize_all

# False negative rate for pairs at the similarity threshold. It drops sharply above the threshold.
MISS_RATE = 0.002
# With six hashes, unrelated strings with a similarity of 0.1 collide once in 20,000 pairs.
HASHES_PER_BAND = 6


def trigram_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two strings' trigram sets.

    Both strings must have at least three code points. Python sets, built once per string per
    batch, are many times faster than Spark's array functions.
    """

    @F.arrow_udf("double")
    def jaccard(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        lefts = left_batch.to_pylist()
        rights = right_batch.to_pylist()
        trigrams = {
            text: {text[i : i + 3] for i in range(len(text) - 2)}
            for text in {*lefts, *rights}
        }
        pairs = ((trigrams[a], trigrams[b]) for a, b in zip(lefts, rights))
        return pa.array([len(a & b) / len(a | b) for a, b in pairs], pa.float64())

    # Mark the UDF nondeterministic so the optimizer does not push it into filters and joins,
    # where it would run once per band.
    return jaccard.asNondeterministic()(left, right)


def similarity_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    text_cols: tuple[str, str],
    threshold: float,
    hashes_per_band: int = HASHES_PER_BAND,
) -> DataFrame:
    """Return distinct `text_cols` pairs that match on `on` with similarity >= `threshold`.

    The output has the join keys, both text columns and `similarity`. There are no false positives,
    and pairs with identical trigram sets are always found. Whether a pair is found depends only on
    its two strings. Strings under three code points have no trigrams and never match. Increasing
    `hashes_per_band` reduces random collisions in large groups but requires more bands.
    """
    if not 0.5 <= threshold < 1:
        raise ValueError("the threshold must be at least 0.5 and below 1")
    id_cols = ("_left_id", "_right_id")
    inputs = materialize_all(
        *(
            df.select(*on, text_col)
            .dropna()
            .where(F.length(text_col) >= 3)
            .distinct()
            .withColumn(id_col, F.monotonically_increasing_id())
            for df, text_col, id_col in zip((left, right), text_cols, id_cols)
        )
    )
    n_bands = math.ceil(math.log(MISS_RATE) / math.log(1 - threshold**hashes_per_band))
    left_bands, right_bands = (
        df.withColumn(
            "_band", F.explode_outer(_band_keys(text_col, n_bands, hashes_per_band))
        ).select(id_col, F.xxhash64("_band", *on).alias("_band"))
        for df, text_col, id_col in zip(inputs, text_cols, id_cols)
    )
    collisions = splittable_join(
        left_bands, disable_broadcast(right_bands), ["_band"], "inner"
    )
    candidates = splittable_join(
        collisions.select(*id_cols).distinct(), inputs[0], id_cols[:1], "inner"
    )
    candidates = splittable_join(
        candidates, inputs[1], [id_cols[1], *on], "inner"
    ).select(*on, *text_cols)
    similarity = trigram_similarity(*text_cols)
    return candidates.withColumn("similarity", similarity).where(
        F.col("similarity") >= threshold
    )


def _band_keys(text_col: str, n_bands: int, hashes_per_band: int) -> Column:
    multipliers = np.random.PCG64(0).random_raw((n_bands, hashes_per_band, 2)) | 1

    @F.arrow_udf("array<bigint>")
    def minhash_bands(batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        code_points = np.frombuffer(
            "".join(texts).encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        ends = np.cumsum([len(text) for text in texts])
        boundary_indices = np.concatenate([ends[:-1] - 2, ends[:-1] - 1])
        trigrams = np.delete(
            code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:],
            boundary_indices,
        )
        starts = np.concatenate([[0], ends[:-1]]) - 2 * np.arange(len(texts))
        keys = np.zeros((n_bands, len(texts)), np.uint64)
        for band_key, band_multipliers in zip(keys, multipliers):
            for a, b in band_multipliers:
                hashed = trigrams * a
                band_key += np.minimum.reduceat((hashed ^ hashed >> 32) * b, starts)
        offsets = np.arange(len(texts) + 1) * n_bands
        return pa.ListArray.from_arrays(offsets, keys.T.ravel().view(np.int64))

    return minhash_bands(text_col)
