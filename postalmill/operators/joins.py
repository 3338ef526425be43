"""Skew-resistant joins between a large DataFrame and a lookup table.

Apart from the join keys `on`, the two sides of a join must not share any column names.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot if its estimated row count reaches both this fraction of an average partition
# and MIN_HOT_ROWS.
HOT_KEY_PARTITION_FRACTION = 0.25
MIN_HOT_ROWS = 10_000
SAMPLE_FRACTION = 0.01


class HotKeys:
    """Detects a DataFrame's hot keys for one or more sets of key columns.

    Detection runs lazily, in a single pass over a sample. It only affects partitioning, never join
    results. With P shuffle partitions, each set of columns has at most 4P hot keys.
    """

    def __init__(self, rows: DataFrame, *key_sets: Sequence[str]):
        self.rows = rows
        self.key_sets = [tuple(key_set) for key_set in key_sets]

    def n_salts(self, on: Sequence[str]) -> Column | None:
        """Return the number of salt values for each row's key, or None if no key is hot."""
        n_salts = None
        n_partitions = get_shuffle_partitions(self.rows)
        tiers = defaultdict(list)
        for key_hash, ratio in self._sizes[self.key_sets.index(tuple(on))].items():
            tiers[min(n_partitions, 4 << int(ratio).bit_length())].append(key_hash)
        for n, hashes in tiers.items():
            n_salts = F.when(F.xxhash64(*on).isin(hashes), n).otherwise(n_salts)
        return None if n_salts is None else F.coalesce(n_salts, F.lit(1))

    @cached_property
    def _sizes(self) -> list[dict[int, float]]:
        """Ratio of each hot key's row count to the hot key threshold, by key set and key hash."""
        ratios: list[dict[int, float]] = [{} for _ in self.key_sets]
        if _is_broadcastable(self.rows):
            return ratios
        max_keys = int(get_shuffle_partitions(self.rows) / HOT_KEY_PARTITION_FRACTION)
        # The last element is a constant, so the largest count equals the sample size.
        hashes = F.array(*(F.xxhash64(*on) for on in self.key_sets), F.lit(0)).alias(
            "hashes"
        )
        sample = self.rows.select(hashes).sample(SAMPLE_FRACTION, seed=0)
        counts = sample.select(F.posexplode("hashes")).groupBy("pos", "col").count()
        frequent_keys = counts.where(F.col("count") >= MIN_HOT_ROWS * SAMPLE_FRACTION)
        top_keys = frequent_keys.orderBy(F.desc("count")).take(
            max_keys * len(ratios) + 1
        )
        for position, key_hash, count in top_keys:
            if (
                position < len(ratios)
                and (ratio := count * max_keys / top_keys[0]["count"]) >= 1
            ):
                ratios[position][key_hash] = ratio
        return ratios


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_equal: bool = False,
    where: Column | None = None,
    keys_like: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys to distribute them across tasks.

    Spark broadcasts the lookup if it is small enough. Otherwise rows with hot keys are salted, and
    only their lookup rows are replicated. The salt is derived from a row's values and its input
    partition, so it can separate even exact duplicates and is deterministic across task retries.
    Filters and projections are not pushed down past the salt, so apply them before the join.

    `keys_like` is an optional source of hot keys: either a DataFrame that is cheaper to compute
    than `rows` and has a similar key distribution, or a `HotKeys` instance shared between joins.
    """
    key_source = rows if keys_like is None else keys_like
    hot_keys = (
        key_source if isinstance(key_source, HotKeys) else HotKeys(key_source, on)
    )
    if _is_broadcastable(lookup) or (n_salts := hot_keys.n_salts(on)) is None:
        return splittable_join(
            rows, lookup, on, how, nulls_equal=nulls_equal, where=where
        )
    salt = unique_column_name("_salt", rows, lookup)
    row_hash = F.hash(F.spark_partition_id(), *hashable_columns(rows))
    rows = rows.withColumn(salt, F.pmod(row_hash, n_salts))
    lookup = lookup.withColumn(salt, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    joined = splittable_join(
        rows, lookup, [*on, salt], how, nulls_equal=nulls_equal, where=where
    )
    return joined.drop(salt)


def fan_out_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    value_cols: Sequence[str],
    *,
    where: Column | None = None,
    keys_like: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Run a left `salted_join` against a lookup that may have hot keys of its own.

    For those keys the join sides are swapped, so their lookup rows are distributed across tasks.
    `value_cols` are the lookup columns that are not used in the join condition.
    """
    hot_keys = HotKeys(lookup, on)
    if (n_salts := hot_keys.n_salts(on)) is None:
        return salted_join(rows, lookup, on, where=where, keys_like=keys_like)
    hot_rows = rows.where(n_salts > 1)
    hot_lookup = lookup.where(n_salts > 1)
    options = {"where": where, "keys_like": keys_like}
    non_hot_joined = salted_join(
        rows.where(n_salts == 1), lookup.where(n_salts == 1), on, **options
    )
    hot_matched = salted_join(
        hot_lookup, hot_rows, on, "inner", where=where, keys_like=hot_keys
    )
    hot_unmatched = salted_join(
        hot_rows, hot_lookup.drop(*value_cols).distinct(), on, "anti", **options
    )
    return non_hot_joined.unionByName(hot_matched).unionByName(
        hot_unmatched, allowMissingColumns=True
    )


def splittable_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_equal: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can always split skewed partitions.

    AQE will not split them if the join shares its partitioning with an upstream or downstream
    aggregation. Adding the key hash to the join condition prevents that. AQE measures compressed
    bytes, so this is sufficient for distinct rows but not for large numbers of duplicates.
    """
    _require_equal_key_types(rows, lookup, on)
    key_aliases = {
        key: unique_column_name(f"_lookup_{key}", rows, lookup) for key in on
    }
    conditions = [
        (
            F.col(left).eqNullSafe(F.col(right))
            if nulls_equal
            else F.col(left) == F.col(right)
        )
        for left, right in key_aliases.items()
    ]
    conditions.append(F.xxhash64(*key_aliases) == F.xxhash64(*key_aliases.values()))
    if where is not None:
        conditions.append(where)
    joined = rows.join(
        lookup.withColumnsRenamed(key_aliases), reduce(and_, conditions), how
    )
    return joined.drop(*key_aliases.values())


def broadcast_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a null-safe broadcast join. The caller must ensure that the lookup is small enough."""
    return splittable_join(rows, F.broadcast(lookup), on, how, nulls_equal=True)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast.

    Spark's size estimate ignores the rows added by an explode, so its broadcast check is unreliable.
    """
    return df.hint("merge")


def flag_matches(
    rows: DataFrame, other: DataFrame, on: Sequence[str], flag: str, **options
) -> DataFrame:
    """Add a boolean `flag` column for keys found in `other`. Passes options to `salted_join`."""
    keys = other.select(*on).distinct().withColumn(flag, F.lit(True))
    return salted_join(rows, keys, on, **options).withColumn(
        flag, F.col(flag).isNotNull()
    )


def matched(
    rows: DataFrame, other: DataFrame, on: Sequence[str], **options
) -> DataFrame:
    """Return rows whose key is in `other` (semi join). Passes options to `salted_join`."""
    return salted_join(rows, other.select(*on).distinct(), on, "semi", **options)


def unmatched(
    rows: DataFrame, other: DataFrame, on: Sequence[str], **options
) -> DataFrame:
    """Return rows whose key is not in `other` (anti join). Passes options to `salted_join`."""
    return salted_join(rows, other.select(*on).distinct(), on, "anti", **options)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `dfs`."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def hashable_columns(rows: DataFrame) -> list[Column]:
    """Return all columns except those containing maps or variants, which Spark cannot hash."""
    names = (
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return [F.col("`" + name.replace("`", "``") + "`") for name in names]


def _is_broadcastable(rows: DataFrame) -> bool:
    """Check whether the DataFrame's estimated size is within Spark's auto-broadcast threshold."""
    estimated_bytes = rows._jdf.queryExecution().analyzed().stats().sizeInBytes()
    return (
        int(str(estimated_bytes))
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _require_equal_key_types(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> None:
    """Reject mismatched join key types, as equal numbers of different widths hash differently."""
    row_types = dict(rows.dtypes)
    lookup_types = dict(lookup.dtypes)
    for key in on:
        if row_types[key] != lookup_types[key]:
            raise TypeError(
                f"join key {key} is {row_types[key]} in rows, {lookup_types[key]} in the lookup"
            )
