"""Hash-clustered storage for looking up a few keys without a full scan.

Rows are written sorted by the hash bucket of their key. A lookup filters on its keys' buckets,
so Parquet statistics can be used to skip the row groups and pages of all other buckets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postalmill.operators.joins import matched

N_BUCKETS = 1 << 20
# Lookups spanning more buckets than this read most pages anyway, so they fall back to a full scan.
MAX_NAMED_BUCKETS = 2_000

_BUCKET_COLUMN = "bucket"


class Clustering:
    """The clustering keys available for lookups. One copy of the data is stored per key column."""

    def __init__(self, *keys: str):
        self.keys = keys

    def arrange(self, df: DataFrame) -> DataFrame:
        """Replicate rows per clustering key, then partition and sort them by bucket for writing."""
        bucketed = df.withColumn(
            _BUCKET_COLUMN, F.explode(F.array(*map(self._bucket, self.keys)))
        )
        # Range partitioning on all columns splits a hot key's bucket across several files.
        return bucketed.repartitionByRange(
            _BUCKET_COLUMN, *df.columns
        ).sortWithinPartitions(_BUCKET_COLUMN)

    def look_up(self, stored_df: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows whose `key` appears in `keys_df`, using null-safe equality."""
        bucket_rows = (
            keys_df.select(self._bucket(key)).distinct().take(MAX_NAMED_BUCKETS + 1)
        )
        if len(bucket_rows) <= MAX_NAMED_BUCKETS:
            buckets = ", ".join(str(bucket) for (bucket,) in bucket_rows) or "NULL"
            stored_df = stored_df.where(f"{_BUCKET_COLUMN} IN ({buckets})")
        return matched(self.rows(stored_df, key), keys_df, [key], nulls_equal=True)

    def rows(self, stored_df: DataFrame, key: str) -> DataFrame:
        """Return each stored row once, from the copy clustered by `key`."""
        start = self.keys.index(key) * N_BUCKETS
        return stored_df.where(
            F.col(_BUCKET_COLUMN).between(start, start + N_BUCKETS - 1)
        ).drop(_BUCKET_COLUMN)

    def _bucket(self, key: str) -> Column:
        return F.pmod(F.hash(key), F.lit(N_BUCKETS)) + self.keys.index(key) * N_BUCKETS
