"""Select one row per group using aggregations, which reduce skewed groups before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postalmill.functions.text import ignoring_case
from postalmill.schemas import text_columns


def get_latest_rows(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by `order_by`."""
    value_cols = [name for name in df.columns if name not in (*key_cols, *order_by)]
    latest = df.groupBy(*key_cols).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("_winner")
    )
    return latest.select(*key_cols, "_winner.*").select(*df.columns)


def unique_value_or_null(column: str) -> Column:
    """Aggregate a group to its only distinct non-null value, or null if it has none or several."""
    return F.when(F.min(column) == F.max(column), F.min(column))


def deduplicate_ignoring_case(
    df: DataFrame, columns: Sequence[str], *aggs: Column
) -> DataFrame:
    """Deduplicate on `columns`, ignoring case and trailing spaces.

    The smallest row in each group is kept intact, so values from different rows are never mixed.
    `aggs` are additional aggregate expressions computed per group.
    """
    text_cols = text_columns(df.schema)
    keys = [
        ignoring_case(name) if name in text_cols else F.col(name) for name in columns
    ]
    grouped = df.groupBy(*(key.alias(f"_key{i}") for i, key in enumerate(keys)))
    deduplicated = grouped.agg(F.min(F.struct(*columns)).alias("_member"), *aggs)
    return deduplicated.select("_member.*", *deduplicated.columns[len(keys) + 1 :])


def nulls_last(*columns: str) -> list[Column]:
    """Return the fields of a struct that sorts by `columns` with nulls last."""
    pairs = ((F.isnull(name).alias(f"_no_{name}"), F.col(name)) for name in columns)
    return [field for pair in pairs for field in pair]
