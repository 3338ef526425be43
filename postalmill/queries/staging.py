"""Queries that profile source tables and load them into staging."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from postalmill.plans import staging
from postalmill.queries.workspace import Workspace
from postalmill.schemas import SOURCE_TABLES, UNITS, WAREHOUSE_SCHEMA
from postalmill.sources.inputs import discover_tables, create_literal_df


def profile_schema(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = SOURCE_TABLES
) -> DataFrame:
    """Profile the columns of each source table, reporting staging types, nulls and lengths."""
    return staging.profile_schema(discover_tables(spark, data_dir, tables))


def conform_types(spark: SparkSession, data_dir: str, table: str = UNITS) -> DataFrame:
    """Cast a table's columns to the staging types, defaulting to string for unmapped types."""
    (source_df,) = discover_tables(spark, data_dir, [table]).values()
    return staging.conform_types(source_df)


def length_violations(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = SOURCE_TABLES
) -> DataFrame:
    """List the source values that are too long for staging."""
    return staging.find_length_violations(discover_tables(spark, data_dir, tables))


def import_source_tables(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    tables: Sequence[str] = SOURCE_TABLES,
) -> DataFrame:
    """Load the given tables into staging and report read, loaded and rejected row counts."""
    ws = Workspace(spark, data_dir, work_dir)
    report = staging.import_tables(
        discover_tables(spark, data_dir, tables),
        staging=lambda name: ws.table(f"staging/{name}"),
        quarantine=ws.quarantine,
    )
    schema = "table_name string, n_columns int, n_read bigint, n_loaded bigint, n_rejected bigint"
    return create_literal_df(spark, report, schema)


def load_query_result(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append the dimension to a staging table by column position and return that table."""
    ws = Workspace(spark, data_dir, work_dir)
    target = ws.table("staging/dimension").create_if_missing(WAREHOUSE_SCHEMA[:-1])
    staging.append_by_position(
        ws.dimension(), target, ws.quarantine("staged_dimension")
    )
    return target.read()
