"""Queries over streets, localities and the street change feed."""

from pyspark.sql import DataFrame, SparkSession

from postalmill.plans import changes, localities, repairs, streets
from postalmill.queries.workspace import Workspace
from postalmill.schemas import DISTRICTS, LOCALITIES, STREET_CHANGES, STREETS


def distinct_ignoring_case(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate street rows, ignoring case and trailing spaces."""
    ws = Workspace(spark, data_dir, work_dir)
    return streets.distinct_ignoring_case(ws.read(STREETS))


def rank_streets_in_locality(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rank streets by name within each locality, giving ties the same rank."""
    ws = Workspace(spark, data_dir, work_dir)
    return streets.rank_by_name(ws.read(STREETS))


def first_district_per_street(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Keep only the first district for each street, ordered by district name."""
    ws = Workspace(spark, data_dir, work_dir)
    districts_df = ws.read(DISTRICTS)
    return streets.keep_first_district(ws.read(STREETS), districts_df)


def street_spelling_clusters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Cluster street name variants within each district and choose a canonical spelling."""
    ws = Workspace(spark, data_dir, work_dir)
    return streets.cluster_spellings(ws.read(STREETS))


def locality_roots(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resolve each locality to the root of its hierarchy."""
    ws = Workspace(spark, data_dir, work_dir)
    return localities.find_root_localities(ws.read(LOCALITIES))


def apply_street_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge a batch of inserts, updates and deletes into the street table."""
    ws = Workspace(spark, data_dir, work_dir)
    table = ws.copy_of(STREETS)
    changes.apply_changes(ws.read(STREET_CHANGES), table, ws.quarantine("changes"))
    return table.read()


def repair_street_references(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Repair missing locality keys and incorrect states in the street table, logging each fix."""
    ws = Workspace(spark, data_dir, work_dir)
    lookups = ws.read(LOCALITIES), ws.read(DISTRICTS)
    return repairs.repair_streets(
        ws.copy_of(STREETS), *lookups, ws.table("street_repairs")
    )


def street_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each street's postal code and name history with validity intervals (SCD Type 2)."""
    ws = Workspace(spark, data_dir, work_dir)
    history_df = changes.street_history(ws.read(STREET_CHANGES))
    return ws.table("street_history").replace(history_df).read()


def code_successors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Map each superseded postal code to its latest replacement."""
    ws = Workspace(spark, data_dir, work_dir)
    return changes.code_successors(ws.read(STREET_CHANGES))
