"""Data quality audits for the source tables and the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from postalmill.plans import source_audits, warehouse_audits
from postalmill.queries.workspace import Workspace
from postalmill.schemas import WAREHOUSE


def source_reconciliation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reconcile row counts between the source tables and the dimension."""
    ws = Workspace(spark, data_dir, work_dir)
    return source_audits.reconcile_row_counts(ws.sources())


def shadowed_fallback_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List fallback rows dropped from the dimension because a street has the same postal code."""
    ws = Workspace(spark, data_dir, work_dir)
    return source_audits.shadowed_fallback_rows(ws.sources())


def orphan_references(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List locality and district foreign keys that are null, unmatched or in another state."""
    ws = Workspace(spark, data_dir, work_dir)
    return source_audits.orphan_references(ws.sources())


def conflicting_lookup_keys(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find duplicate locality and district keys that cause join fan-out."""
    ws = Workspace(spark, data_dir, work_dir)
    return source_audits.conflicting_lookup_keys(ws.sources())


def code_format_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count malformed postal codes per source, and those that mask a match with a street code."""
    ws = Workspace(spark, data_dir, work_dir)
    return source_audits.code_formats(ws.sources())


def cleaning_collisions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find distinct street values that collide after being sanitized for export."""
    ws = Workspace(spark, data_dir, work_dir)
    return source_audits.cleaning_collisions(ws.sources())


def quarantine_causes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find values that cause malformed export lines and count the rows each fix would recover."""
    ws = Workspace(spark, data_dir, work_dir)
    return source_audits.find_quarantine_causes(ws.dimension())


def ambiguous_codes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find postal codes with multiple warehouse rows and the level at which the rows conflict."""
    ws = Workspace(spark, data_dir, work_dir)
    return warehouse_audits.find_ambiguous_codes(ws.read(WAREHOUSE))


def token_consistency_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Check that stored streets and tokens map one-to-one, without requiring the salt."""
    ws = Workspace(spark, data_dir, work_dir)
    return warehouse_audits.check_token_consistency(ws.read(WAREHOUSE))


def token_exposure_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find tokens whose street could be re-identified from the accompanying postal codes."""
    ws = Workspace(spark, data_dir, work_dir)
    return warehouse_audits.measure_token_exposure(ws.read(WAREHOUSE))


def coverage_by_area(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report warehouse completeness per city, per state and overall."""
    ws = Workspace(spark, data_dir, work_dir)
    return warehouse_audits.compute_coverage_by_area(ws.read(WAREHOUSE))


def city_code_ranges(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate the warehouse into postal code ranges that each belong to a single city."""
    ws = Workspace(spark, data_dir, work_dir)
    return warehouse_audits.build_city_code_ranges(ws.read(WAREHOUSE))
