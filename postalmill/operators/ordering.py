"""Skew-tolerant window functions for groups that may be too large for a single task.

Regular groups are sorted in one task. Hot groups are range-partitioned into slices that are sorted
independently; per-slice aggregates then propagate running totals and lag/lead values across slice
boundaries.

With P shuffle partitions there are at most P hot groups and 2P slices, regardless of data volume.
This bounds the size of every broadcast in this module.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from postalmill.operators.joins import (
    broadcast_join,
    get_shuffle_partitions,
    salted_join,
)
from postalmill.sources.batches import materialize

# Up to this size, sorting a group in one task is faster than splitting it across the cluster.
MAX_UNSPLIT_GROUP_SIZE = 100_000

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows sorted ascending by `order`, nulls first. Null group keys compare equal."""

    rows: DataFrame
    group: Sequence[str]
    order: Sequence[str]
    is_sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group: Sequence[str],
        order: Sequence[str],
        max_whole_group: int = MAX_UNSPLIT_GROUP_SIZE,
    ) -> "OrderedGroups":
        """Detect hot groups and split them into slices. `order` must be unique within a group."""
        regular_df, hot_df = split_off_hot_groups(df, group, max_whole_group)
        regular_df = regular_df.withColumn(_SLICE_COLUMN, F.lit(None).cast("int"))
        if hot_df is None:
            return cls(regular_df, group, order, is_sliced=False)
        return cls(
            regular_df.unionByName(_assign_range_slices(hot_df, group, order)),
            group,
            order,
            is_sliced=True,
        )

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows by a condition, preserving their order."""
        return replace(self, rows=self.rows.where(condition))

    def with_running_total(self, name: str, amount: Column) -> "OrderedGroups":
        """Add the cumulative sum of a non-null `amount`, including the current row."""
        running_sum = F.sum(amount).over(
            self._in_slice().rowsBetween(Window.unboundedPreceding, 0)
        )
        preceding_slices = self._slices().rowsBetween(Window.unboundedPreceding, -1)
        df = self._with_carry(F.sum(amount), F.sum("_summary").over(preceding_slices))
        return self._add(df, name, running_sum + F.coalesce("_carry", F.lit(0)))

    def with_previous(self, name: str, value: Column) -> "OrderedGroups":
        """Add the previous row's value (lag), or null for the first row of a group."""
        return self._with_neighbour(name, value, F.lag, F.max_by)

    def with_next(self, name: str, value: Column) -> "OrderedGroups":
        """Add the next row's value (lead), or null for the last row of a group."""
        return self._with_neighbour(name, value, F.lead, F.min_by)

    def result(self) -> DataFrame:
        """Return the DataFrame with all added columns, dropping the internal slice ID."""
        return self.rows.drop(_SLICE_COLUMN)

    def _with_neighbour(
        self, name: str, value: Column, offset_fn, boundary_agg
    ) -> "OrderedGroups":
        # Wrap the value in a struct to distinguish a null value from no adjacent row in the slice.
        wrapped = F.struct(value.alias("value"))
        df = self._with_carry(
            boundary_agg(wrapped, F.struct(*self.order)),
            offset_fn("_summary").over(self._slices()),
        )
        neighbour = F.coalesce(offset_fn(wrapped).over(self._in_slice()), "_carry")
        return self._add(df, name, neighbour["value"])

    def _with_carry(self, summary: Column, carry: Column) -> DataFrame:
        if not self.is_sliced:
            return self.rows.withColumn("_carry", F.lit(None))
        slice_keys = [*self.group, _SLICE_COLUMN]
        sliced_df = self.rows.where(F.col(_SLICE_COLUMN).isNotNull())
        summary_df = sliced_df.groupBy(*slice_keys).agg(summary.alias("_summary"))
        carry_df = materialize(
            summary_df.select(*slice_keys, carry.alias("_carry"))
        ).read()
        return broadcast_join(self.rows, carry_df, slice_keys)

    def _add(self, df: DataFrame, name: str, value: Column) -> "OrderedGroups":
        return replace(self, rows=df.withColumn(name, value).drop("_carry"))

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.group, _SLICE_COLUMN).orderBy(*self.order)

    def _slices(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(_SLICE_COLUMN)


def with_rank(
    df: DataFrame,
    name: str,
    group: Sequence[str],
    order: Sequence[str],
    max_whole_group: int = MAX_UNSPLIT_GROUP_SIZE,
) -> DataFrame:
    """Add each row's rank within its group. As in SQL RANK, ties share a rank and leave a gap.

    Range partitioning cannot split ties, so hot groups are pre-aggregated to a count per sort key.
    """
    regular_df, hot_df = split_off_hot_groups(df, group, max_whole_group)
    window = Window.partitionBy(*group).orderBy(*order)
    ranked_df = regular_df.withColumn(name, F.rank().over(window).cast("bigint"))
    if hot_df is None:
        return ranked_df
    tie_counts = materialize(
        hot_df.groupBy(*group, *order).agg(F.count("*").alias("_n_tied"))
    ).read()
    hot_ranks = (
        OrderedGroups(
            _assign_range_slices(tie_counts, group, order), group, order, is_sliced=True
        )
        .with_running_total("_n_so_far", F.col("_n_tied"))
        .result()
        .select(*group, *order, (F.col("_n_so_far") - F.col("_n_tied") + 1).alias(name))
    )
    return ranked_df.unionByName(
        salted_join(hot_df, hot_ranks, [*group, *order], nulls_equal=True)
    )


def get_top_ranked(
    df: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the rank-1 rows of each group, using a min aggregate instead of a sort."""
    sort_key = F.struct(*order)
    bounds = df.groupBy(*group).agg(
        F.min(sort_key).alias("_first"), F.max(sort_key).alias("_last")
    )
    # Only groups with more than one distinct sort key have rows to filter out.
    multi_rank_groups = bounds.where(F.col("_first") < F.col("_last")).drop("_last")
    return salted_join(
        df,
        multi_rank_groups,
        group,
        "anti",
        nulls_equal=True,
        where=sort_key > F.col("_first"),
    )


def split_off_hot_groups(
    df: DataFrame, group: Sequence[str], max_whole_group: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into (regular, hot) DataFrames. The second is None if no group is hot.

    Only the P largest groups can be hot: any other is no larger than an average partition.
    """
    group_sizes = df.groupBy(*group).agg(F.count("*").alias("_size"))
    oversized = group_sizes.where(F.col("_size") > max_whole_group).orderBy(
        F.desc("_size")
    )
    hot_batch = materialize(oversized.limit(get_shuffle_partitions(df)).select(*group))
    if not hot_batch.n_rows:
        return df, None
    hot_keys = hot_batch.read()
    return broadcast_join(df, hot_keys, group, "anti"), broadcast_join(
        df, hot_keys, group, "semi"
    )


def _assign_range_slices(
    df: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Assign slice IDs by range partition and materialize them, as the bounds vary between runs."""
    partitioned_df = df.repartitionByRange(*group, *order)
    return materialize(
        partitioned_df.withColumn(_SLICE_COLUMN, F.spark_partition_id())
    ).read()
