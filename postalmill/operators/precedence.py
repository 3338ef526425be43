"""Merge sources by key, giving precedence to a primary source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postalmill.operators.joins import flag_matches, union_all


def find_uncovered_rows(
    secondary: DataFrame, primary: DataFrame, key: str
) -> DataFrame:
    """Return secondary rows whose key is non-null and absent from the primary.

    Uses an outer join and a filter because Spark would push an anti join into every branch of a
    union of secondaries, sorting the primary's keys once per branch.
    """
    has_key = F.col(key).isNotNull()
    flagged = flag_matches(
        secondary.where(has_key), primary.where(has_key), [key], "_covered"
    )
    return flagged.where(~F.col("_covered")).drop("_covered")


def fallback_merge(
    primary: DataFrame, secondaries: Sequence[DataFrame], key: str
) -> DataFrame:
    """Union the primary with secondary rows for keys it does not contain, then deduplicate.

    Secondaries have equal precedence, so several of them may contribute rows for the same key.
    """
    if not secondaries:
        return primary.distinct()
    return primary.unionByName(
        find_uncovered_rows(union_all(secondaries), primary, key)
    ).distinct()
