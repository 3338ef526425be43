"""Queries that refresh, back up and repair the warehouse table."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postalmill.operators.joins import union_all
from postalmill.plans import backups, keys, publication, refresh
from postalmill.plans.runs import STAGES, PipelineRun
from postalmill.queries.workspace import PUBLIC_SALT, Workspace
from postalmill.schemas import ADDRESSES, BACKUP, SOURCE_TABLES, WAREHOUSE
from postalmill.sources.fixed_paths import ParquetTable
from postalmill.sources.inputs import create_literal_df

PUBLISHED_NAME = "published_dim_postal"


def refresh_dimension(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    salt: str = PUBLIC_SALT,
) -> DataFrame:
    """Build the dimension, add street tokens, export it and overwrite the warehouse."""
    ws = Workspace(spark, data_dir, work_dir)
    warehouse = ws.copy_of(WAREHOUSE)
    export = ws.table("export", "text")
    refresh.refresh(ws.dimension(), salt, warehouse, ws.quarantine("refresh"), export)
    return warehouse.read()


def refresh_all_or_nothing(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    salt: str = PUBLIC_SALT,
) -> DataFrame:
    """Refresh the warehouse only if no rows are malformed and return a one-row status report."""
    ws = Workspace(spark, data_dir, work_dir)
    result = refresh.refresh_strictly(
        ws.dimension(), salt, ws.copy_of(WAREHOUSE), ws.quarantine("refresh")
    )
    schema = "status string, n_candidates bigint, n_bad bigint, n_before bigint, n_after bigint"
    return create_literal_df(spark, [result], schema)


def refresh_repairing_rows(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    salt: str = PUBLIC_SALT,
) -> DataFrame:
    """Refresh the warehouse, sanitizing separators and line breaks so no rows are quarantined."""
    ws = Workspace(spark, data_dir, work_dir)
    warehouse = ws.copy_of(WAREHOUSE)
    export = ws.table("export", "text")
    repaired_df = refresh.repair(ws.dimension())
    refresh.refresh(repaired_df, salt, warehouse, ws.quarantine("refresh"), export)
    return warehouse.read()


def refresh_stable_states(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    salt: str = PUBLIC_SALT,
    max_loss_percent: float = 5,
) -> DataFrame:
    """Refresh states within the postal code loss threshold, leaving the others unchanged."""
    ws = Workspace(spark, data_dir, work_dir)
    warehouse = ws.copy_of(WAREHOUSE)
    quarantine = ws.quarantine("refresh")
    report_df = refresh.refresh_stable_states(
        ws.dimension(), salt, warehouse, quarantine, max_loss_percent
    )
    ws.table("drift_report").replace(report_df)
    return warehouse.read()


def merge_changed_codes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    salt: str = PUBLIC_SALT,
) -> DataFrame:
    """Merge only changed postal codes and return the warehouse with each code's merge action."""
    ws = Workspace(spark, data_dir, work_dir)
    warehouse = ws.warehouse_by_state()
    quarantine = ws.quarantine("refresh")
    actions = refresh.merge_changed_codes(ws.dimension(), salt, warehouse, quarantine)
    return refresh.with_actions(warehouse.read(), actions)


def reload_chosen_states(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    salt: str = PUBLIC_SALT,
    states: Sequence[str] = ("VZ", "QN"),
) -> DataFrame:
    """Reload the given states, leaving the other warehouse partitions untouched."""
    ws = Workspace(spark, data_dir, work_dir)
    warehouse = ws.warehouse_by_state()
    dimension_df = ws.dimension(states)
    refresh.reload_states(
        dimension_df, states, salt, warehouse, ws.quarantine("refresh")
    )
    return warehouse.read()


def publish_dimension(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    salt: str = PUBLIC_SALT,
) -> DataFrame:
    """Publish an export and a Parquet table to fixed paths and return their manifest.

    Both go under `published` in the work directory. The table's catalog name is `PUBLISHED_NAME`.
    """
    ws = Workspace(spark, data_dir, work_dir)
    publish_dir = ws.folder / "published"
    table = ParquetTable(publish_dir / f"{WAREHOUSE}.parquet", PUBLISHED_NAME)
    if not table.folder.exists():
        table.replace(ws.read(WAREHOUSE))
    outputs = publish_dir / "export", table, ws.quarantine("publication")
    return publication.publish(
        ws.sources(), salt, *outputs, ignore_case=True, crlf=True
    )


def assign_dimension_keys(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Assign stable surrogate keys to warehouse locations, then to those a refresh would add."""
    ws = Workspace(spark, data_dir, work_dir)
    key_table = ws.table("postal_keys")
    for snapshot_df in (ws.read(WAREHOUSE), refresh.loadable_rows(ws.dimension())):
        keys.update_surrogate_keys(snapshot_df, key_table)
    return key_table.read()


def diff_dimension(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Preview a refresh, listing added rows, removed rows and rows whose count would change."""
    ws = Workspace(spark, data_dir, work_dir)
    return refresh.diff(ws.dimension(), ws.read(WAREHOUSE))


def refresh_drift_check(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_loss_percent: float = 5,
) -> DataFrame:
    """Count the postal codes a refresh would add or remove per state and flag excessive losses."""
    ws = Workspace(spark, data_dir, work_dir)
    warehouse_df = ws.read(WAREHOUSE)
    return refresh.drift(ws.dimension(), warehouse_df, max_loss_percent)


def codes_lost_to_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List postal codes whose rows would all be quarantined on refresh, with address counts."""
    ws = Workspace(spark, data_dir, work_dir)
    addresses_df = ws.read(ADDRESSES)
    return refresh.codes_lost_to_quarantine(ws.dimension(), addresses_df)


def backup_dimension(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append a snapshot of the warehouse to its backup table, and return the backup table."""
    ws = Workspace(spark, data_dir, work_dir)
    backup = ws.copy_of(BACKUP)
    backups.back_up(ws.read(WAREHOUSE), backup)
    return backup.read()


def compact_backup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the backup table, keeping an occurrence count for each row."""
    ws = Workspace(spark, data_dir, work_dir)
    target = ws.table("compacted_backup")
    backups.compact(ws.read(BACKUP), ws.read(WAREHOUSE), target)
    return target.read()


def restore_missing_codes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Restore missing postal codes from backup and return the warehouse with a `restored` flag."""
    ws = Workspace(spark, data_dir, work_dir)
    warehouse = ws.copy_of(WAREHOUSE)
    existing_df = warehouse.read().withColumn("restored", F.lit(False))
    restored_df = backups.restore_missing_codes(ws.read(BACKUP), warehouse)
    return existing_df.unionByName(restored_df.withColumn("restored", F.lit(True)))


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    salt: str = PUBLIC_SALT,
    tables: Sequence[str] = SOURCE_TABLES,
    stages: Sequence[str] = STAGES,
    run_id: str | None = None,
) -> DataFrame:
    """Run the backup, import, build, export and reload stages and report row counts for each.

    Each call starts a new run unless `run_id` identifies an existing run to resume.
    """
    ws = Workspace(spark, data_dir, work_dir)
    report = _build_run(ws, run_id or uuid.uuid4().hex, stages, tables).execute(salt)
    rows = [(stage, *counts) for stage, counts in report.items()]
    return create_literal_df(
        spark, rows, "stage string, n_rows bigint, n_rejected bigint"
    )


def resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    salt: str = PUBLIC_SALT,
) -> DataFrame:
    """Simulate recovery of an interrupted run and return the backup and warehouse rows.

    The run stops after the backup stage and again between export and reload. The final restart
    finds it already complete. Each attempt relies only on state persisted by earlier attempts.
    """
    ws = Workspace(spark, data_dir, work_dir)
    run_id = uuid.uuid4().hex
    for stop_after in ("backup", "export", None, None):
        _build_run(ws, run_id, ("backup", "build", "export", "reload")).execute(
            salt, stop_after
        )
    return union_all(
        ws.table(name).read().select(F.lit(name).alias("table_name"), "*")
        for name in (BACKUP, WAREHOUSE)
    )


def _build_run(
    ws: Workspace,
    run_id: str,
    stages: Sequence[str],
    tables: Sequence[str] = SOURCE_TABLES,
) -> PipelineRun:
    warehouse = ws.copy_of(WAREHOUSE)
    backup = ws.copy_of(BACKUP)
    return PipelineRun(
        run_id, ws.data_dir, ws.folder, warehouse, backup, stages, tables
    )
