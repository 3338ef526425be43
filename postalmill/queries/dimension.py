"""Queries that build the postal dimension, its components and its variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postalmill.operators import precedence
from postalmill.plans import dimension
from postalmill.queries.workspace import Workspace
from postalmill.sources.inputs import discover_tables


def build_dimension(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge streets with four fallback sources, used only for postal codes with no street."""
    ws = Workspace(spark, data_dir, work_dir)
    return dimension.build_dimension(ws.sources())


def build_dimension_ignoring_case(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the dimension ignoring case and trailing spaces in every comparison."""
    ws = Workspace(spark, data_dir, work_dir)
    return dimension.build_dimension_ignoring_case(ws.sources())


def street_directory(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List every street with its city and district names, joined on ID and state."""
    ws = Workspace(spark, data_dir, work_dir)
    return dimension.build_street_directory(ws.sources())


def fallback_codes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List postal codes found only in localities, mailboxes, large users or operating units."""
    ws = Workspace(spark, data_dir, work_dir)
    return dimension.fallback_codes(ws.sources())


def dimension_lineage(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the source lineage of each dimension row."""
    ws = Workspace(spark, data_dir, work_dir)
    return dimension.build_lineage(ws.sources())


def one_row_per_code(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build a lookup table with exactly one row per postal code."""
    ws = Workspace(spark, data_dir, work_dir)
    return dimension.build_code_lookup(ws.sources())


def fallback_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge urgent orders with two fallback sources: high-priority orders and all customers."""
    orders, customers = discover_tables(
        spark, data_dir, ["orders", "customer"]
    ).values()

    def prepare_source(
        df: DataFrame, name: str, key_col: str, label_col: str
    ) -> DataFrame:
        return df.select(key_col, F.lit(name), label_col).toDF(
            "merge_key", "source", "label"
        )

    urgent_df, high_priority_df = (
        prepare_source(
            orders.where(orders.o_orderpriority == priority),
            name,
            "o_custkey",
            "o_orderstatus",
        )
        for name, priority in (("urgent", "1-URGENT"), ("high", "2-HIGH"))
    )
    all_customers_df = prepare_source(
        customers, "customer", "c_custkey", "c_mktsegment"
    )
    return precedence.fallback_merge(
        urgent_df, [high_priority_df, all_customers_df], "merge_key"
    )
