"""Distributed prefix sums over ordered rows, either globally or within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postalmill.operators.joins import broadcast_join, get_shuffle_partitions
from postalmill.sources.batches import materialize


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_column: str,
    value: Column,
    order_by: Sequence[Column | str],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of `value`, which must be non-null, over the preceding rows in each group.

    Rows are range-partitioned so a large group spans many tasks, and each partition is summed
    independently. Only a partition's first group can have rows in earlier partitions, so at most
    one offset row per partition is broadcast. `df` is read twice, once to sample the range bounds.
    """
    ranges = df.repartitionByRange(*group, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range bounds are sampled and vary between runs, so materialize to keep partition IDs stable.
    ranges = materialize(ranges).read()
    keys = ["_range", *group]
    group_window = Window.partitionBy(*group).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy(*keys).agg(F.sum(value).alias("_total"))
    offsets = totals.select(
        *keys, F.sum("_total").over(preceding_window).alias("_carry")
    )

    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    repartitioned = ranges.repartitionById(get_shuffle_partitions(df), "_range")
    local_sums = repartitioned.withColumn(
        output_column, F.sum(value).over(running_window) - value
    )
    with_offsets = broadcast_join(local_sums, offsets.dropna(subset="_carry"), keys)
    prefix_sum = F.col(output_column) + F.coalesce("_carry", F.lit(0))
    return with_offsets.withColumn(output_column, prefix_sum).drop("_range", "_carry")
