"""Approximate queries with stated error bounds."""

from pyspark.sql import DataFrame, SparkSession

from postalmill.plans import estimates
from postalmill.queries.workspace import Workspace
from postalmill.schemas import LARGE_USERS, STREETS, UNITS


def approx_distinct_by_state(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate distinct counts of postal codes and street values per state and overall."""
    ws = Workspace(spark, data_dir, work_dir)
    return estimates.estimate_distinct_by_state(ws.read(STREETS))


def approx_length_quantiles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate length quantiles for each source string column to help choose column widths."""
    ws = Workspace(spark, data_dir, work_dir)
    return estimates.length_quantiles(ws.sources())


def approx_hot_keys(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find hot locality, district, postal code and name keys that would skew street joins."""
    ws = Workspace(spark, data_dir, work_dir)
    streets_df = ws.read(STREETS)
    return estimates.find_heavy_hitters(
        streets_df, ["loc_nu", "bai_nu_ini", "cep", "log_no"]
    )


def approx_code_coverage(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a membership filter of all street postal codes and test fallback codes against it."""
    ws = Workspace(spark, data_dir, work_dir)
    sources = ws.sources()
    filter_table = ws.table("street_code_summary")
    estimates.write_street_code_filter(sources[STREETS], filter_table)
    return estimates.screen_fallback_codes(sources, filter_table.read())


def approx_similar_addresses(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find large users and operating units with near-duplicate addresses in the same locality."""
    ws = Workspace(spark, data_dir, work_dir)
    large_users_df = ws.read(LARGE_USERS)
    return estimates.find_similar_addresses(large_users_df, ws.read(UNITS))
