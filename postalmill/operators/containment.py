"""Count supersets without collecting any set or joining all overlapping pairs.

Identical sets are deduplicated first. Each set is then compared only with candidates containing its
rarest element, so a very common element adds no candidates unless the set has no rarer one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postalmill.operators.joins import splittable_join
from postalmill.sources.batches import materialize, materialize_all

_SIGNATURE_COLUMNS = ("size", "mask", "first_sum", "second_sum")


def count_supersets(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each `owner` in `queries` with its set's `size` and `n_supersets` in `targets`.

    Both inputs contain non-null (`owner`, `element`) pairs. Duplicate pairs count once.
    """
    query_pairs, target_pairs = materialize_all(queries.distinct(), targets.distinct())
    query_sets, target_sets = materialize_all(
        _compute_signatures(query_pairs),
        _deduplicate_sets(_compute_signatures(target_pairs)),
    )
    unique_query_sets = _deduplicate_sets(query_sets)
    query_elements, target_elements = materialize_all(
        splittable_join(query_pairs, unique_query_sets, ["owner"], "inner").select(
            "element", "owner", "size", "mask"
        ),
        splittable_join(target_pairs, target_sets, ["owner"], "inner").select(
            "element", F.struct("owner", "size", "mask", "n_equal").alias("other")
        ),
    )
    element_counts = target_elements.groupBy("element").count()
    rarest = (
        splittable_join(query_elements, element_counts, ["element"])
        .groupBy("owner", "size", "mask")
        .agg(F.min(F.struct("count", "element"))["element"].alias("element"))
    )
    may_be_subset = F.expr("size <= other.size AND mask & ~other.mask = 0")
    candidates = splittable_join(
        rarest, target_elements, ["element"], "inner", where=may_be_subset
    )
    candidates = materialize(candidates.select("owner", "other")).read()

    required_elements = splittable_join(query_elements, candidates, ["owner"], "inner")
    matches = splittable_join(
        required_elements, target_elements, ["other", "element"], "semi"
    )
    supersets = (
        matches.groupBy("owner", "size", "other")
        .count()
        .where(F.col("count") == F.col("size"))
    )
    superset_counts = supersets.groupBy("owner").agg(
        F.sum("other.n_equal").alias("n_supersets")
    )
    counts_by_signature = query_sets.join(superset_counts, "owner").drop("owner")
    result = splittable_join(
        query_sets, counts_by_signature, _SIGNATURE_COLUMNS
    ).fillna(0, "n_supersets")
    return result.select("owner", "size", "n_supersets")


def _compute_signatures(pairs: DataFrame) -> DataFrame:
    """Compute each set's signature: its size, an element bitmask and two sums of 64-bit hashes."""
    hash1, hash2 = (
        F.xxhash64(F.lit(seed), "element").cast("decimal(28, 0)") for seed in (1, 2)
    )
    return pairs.groupBy("owner").agg(
        F.count("*").alias("size"),
        F.bit_or(F.expr("shiftleft(1L, hash(element))")).alias("mask"),
        F.sum(hash1).alias("first_sum"),
        F.sum(hash2).alias("second_sum"),
    )


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    grouped = signatures.groupBy(*_SIGNATURE_COLUMNS)
    return grouped.agg(F.min("owner").alias("owner"), F.count("*").alias("n_equal"))
