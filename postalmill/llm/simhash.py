"""Near-duplicate detection with SimHash (Charikar, 2002).

Similar texts have fingerprints with a small Hamming distance. Texts are read once. Fingerprints
are deduplicated before the search, so many exact copies cost no more than a single document.
The search in `pivots` has no false negatives.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from postalmill.llm.blocks import map_texts
from postalmill.llm.components import label_components
from postalmill.llm.pivots import MAX_CELL_SIZE, find_spanning_edges
from postalmill.operators.joins import salted_join
from postalmill.sources.batches import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_SHINGLES_PER_BATCH = 1 << 15


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a bigint SimHash: the bits set in over half of a text's XXH64 word shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count
    each time. A text shorter than `shingle_words` forms one shingle; one without words gives zero.
    """

    def hash_block(texts: list[bytes]) -> pa.Array:
        bits = np.stack([_majority_bits(text, shingle_words) for text in texts])
        return pa.array(np.packbits(bits).view(np.int64))

    return map_texts(text, hash_block, "bigint")


def near_duplicate_groups(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's key, `fingerprint` and the component columns from `group_fingerprints`."""
    fingerprints = docs.select(
        F.col(key).alias("key"), simhash(text, shingle_words).alias("fingerprint")
    )
    groups = group_fingerprints(materialize(fingerprints).read(), max_distance)
    return groups.withColumnRenamed("key", key)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_cell_size: int = MAX_CELL_SIZE,
) -> DataFrame:
    """Add `component_id`, the connected component's smallest key, to (`key`, `fingerprint`) rows.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Duplicate rows
    are preserved, and `component_id` is null only if all keys in the component are null. Also adds
    `component`, a representative fingerprint that distinguishes components even with duplicate keys.
    """
    counts = fingerprints.groupBy("fingerprint").agg(
        F.min("key").alias("key"), F.count("*").alias("n")
    )
    distinct = materialize(counts).read()
    labels = label_components(
        find_spanning_edges(distinct, max_distance, max_cell_size)
    )
    labeled = distinct.join(
        labels.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    # Most documents are singleton components and need no entry in the lookup table.
    duplicates = labeled.where((F.col("n") > 1) | F.col("component").isNotNull())
    duplicates = duplicates.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    duplicates = materialize(duplicates).read()
    min_keys = duplicates.groupBy("component").agg(F.min("key").alias("component_id"))
    lookup = salted_join(duplicates, min_keys, ["component"]).drop("key", "n")
    defaults = {"component": "fingerprint", "component_id": "key"}
    grouped = salted_join(fingerprints, lookup, ["fingerprint"])
    return grouped.withColumns(
        {name: F.coalesce(name, default) for name, default in defaults.items()}
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest key in each near-duplicate group, preserving its columns.

    Ties, from duplicate or all-null keys within a group, are broken by the smallest text.
    """
    rows = docs.select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.struct("*").alias("row")
    )
    groups = near_duplicate_groups(
        rows, key="key", shingle_words=shingle_words, max_distance=max_distance
    )
    is_min_key = F.col("key").eqNullSafe(F.col("component_id"))
    by_key = groups.groupBy("key").agg(
        F.count("*").alias("n"), F.bool_or(is_min_key).alias("leads")
    )
    excluded_keys = materialize(
        by_key.where((F.col("n") > 1) | ~F.col("leads")).drop("n")
    ).read()
    deduplicated = salted_join(
        rows.drop("text"), excluded_keys, ["key"], "anti", nulls_equal=True
    )

    # A duplicate key does not identify which row to keep, so disambiguate by fingerprint.
    duplicate_keys = excluded_keys.where("leads")
    if not duplicate_keys.isEmpty():
        candidates = salted_join(
            rows, duplicate_keys, ["key"], "semi", nulls_equal=True
        )
        hashed = materialize(
            candidates.withColumn("fingerprint", simhash("text", shingle_words))
        )
        canonical = groups.where(is_min_key).distinct()
        join_keys = ["key", "fingerprint"]
        candidates = salted_join(
            hashed.read(), canonical, join_keys, "inner", nulls_equal=True
        )
        selected = candidates.groupBy("component").agg(
            F.min_by("row", F.struct("text")).alias("row")
        )
        deduplicated = deduplicated.select("row").union(selected.select("row"))
    return deduplicated.select("row.*")


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return 2 * bit_counts > n_shingles
