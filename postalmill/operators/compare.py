"""Compare two DataFrames as multisets of rows: nulls compare equal and duplicates count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def count_sides(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows by `columns` on each side (`n_old`, `n_new`), with one shuffle and no join."""
    return _union_old_and_new(old, new, columns).groupBy(*columns).agg(*_side_counts())


def find_differing_keys(
    old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ in `columns`, with row counts `n_old` and `n_new`.

    Only counts and a sum of 64-bit row hashes are shuffled per key, not the rows themselves.
    """
    is_old = F.col("_is_old")
    grouped = _union_old_and_new(old, new, columns).groupBy(key)
    hash_diff = F.sum(_row_hash(columns) * F.when(is_old, -1).otherwise(1)).alias(
        "_balance"
    )
    has_changed = (F.col("n_old") != F.col("n_new")) | (F.col("_balance") != 0)
    return grouped.agg(*_side_counts(), hash_diff).where(has_changed).drop("_balance")


def compute_fingerprint(df: DataFrame) -> Row:
    """Compute a cheap, order-independent fingerprint: row count and sum of 64-bit row hashes."""
    hash_sum = F.sum(_row_hash(df.columns)).alias("hash_sum")
    return df.agg(F.count("*").alias("n_rows"), hash_sum).first()


def _union_old_and_new(
    old: DataFrame, new: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return old.select(*columns, F.lit(True).alias("_is_old")).unionByName(
        new.select(*columns, F.lit(False).alias("_is_old"))
    )


def _side_counts() -> tuple[Column, Column]:
    return F.count_if("_is_old").alias("n_old"), F.count_if(~F.col("_is_old")).alias(
        "n_new"
    )


def _row_hash(columns: Sequence[str]) -> Column:
    """Return a row hash, cast to decimal so it can be summed without overflow."""
    # xxhash64 skips nulls, so pair each value with a null flag to preserve its position.
    fields = [field for name in columns for field in (F.isnull(name), F.col(name))]
    return F.xxhash64(*fields).cast("decimal(28, 0)")
