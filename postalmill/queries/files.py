"""Queries that export, validate and load delimited files."""

from pyspark.sql import DataFrame, SparkSession

from postalmill.plans import exports, loads
from postalmill.queries.workspace import PUBLIC_SALT, Workspace
from postalmill.schemas import FILE_LINES, WAREHOUSE
from postalmill.sources.inputs import as_file_lines


def export_dimension_file(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    salt: str = PUBLIC_SALT,
) -> DataFrame:
    """Export the dimension with street tokens and return both exported and quarantined lines."""
    ws = Workspace(spark, data_dir, work_dir)
    export = ws.table("export", "text")
    quarantine = ws.quarantine("export")
    exports.export_dimension(ws.dimension(), salt, export, quarantine)
    return exports.with_line_check(export.read()).unionByName(quarantine.read())


def reload_from_export(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    salt: str = PUBLIC_SALT,
) -> DataFrame:
    """Export the dimension to delimited files, then reload the warehouse from them."""
    ws = Workspace(spark, data_dir, work_dir)
    export = ws.table("export", "text")
    warehouse = ws.copy_of(WAREHOUSE)
    exports.export_dimension(ws.dimension(), salt, export, ws.quarantine("export"))
    loads.reload_from_lines(
        as_file_lines(export.read()), warehouse, ws.quarantine("lines")
    )
    return warehouse.read()


def export_backup_file(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the warehouse in the legacy backup format and flag rows that the format corrupts."""
    ws = Workspace(spark, data_dir, work_dir)
    return exports.export_legacy_backup(
        ws.read(WAREHOUSE), ws.table("legacy_backup", "text")
    )


def export_quoted_file(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the warehouse in a lossless quoted format and return the round-tripped records."""
    ws = Workspace(spark, data_dir, work_dir)
    reloaded_df = exports.export_quoted(
        ws.read(WAREHOUSE), ws.table("quoted_export", "text")
    )
    return exports.quoted_records(reloaded_df)


def field_count_check(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count the lines in each file with and without the expected eight fields."""
    ws = Workspace(spark, data_dir, work_dir)
    return loads.field_counts(ws.read(FILE_LINES))


def rejected_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid lines and return them with their file name and rejection reason."""
    ws = Workspace(spark, data_dir, work_dir)
    return (
        ws.quarantine("lines").replace(loads.rejected_lines(ws.read(FILE_LINES))).read()
    )


def reload_from_file(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Overwrite the warehouse table with the valid lines from delimited files."""
    ws = Workspace(spark, data_dir, work_dir)
    warehouse = ws.copy_of(WAREHOUSE)
    loads.reload_from_lines(ws.read(FILE_LINES), warehouse, ws.quarantine("lines"))
    return warehouse.read()


def load_whole_files_only(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append each delimited file atomically and return a per-file load report."""
    ws = Workspace(spark, data_dir, work_dir)
    target = ws.table("loaded_files")
    return loads.load_files_atomically(
        ws.read(FILE_LINES), target, ws.quarantine("files")
    )
