"""Append-only backup of the warehouse table. Rows are copied table to table, so it is lossless."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postalmill.operators.compare import count_sides
from postalmill.operators.precedence import find_uncovered_rows
from postalmill.schemas import WAREHOUSE_COLUMNS, WAREHOUSE_SCHEMA
from postalmill.sources.batches import write_batch
from postalmill.sources.tables import TargetTable


class CompactionMismatchError(RuntimeError):
    """Raised when the sum of `n_copies` after compaction differs from the backup's row count."""


def snapshot(warehouse: DataFrame) -> DataFrame:
    """Select the columns to back up and conform them to the warehouse schema."""
    return warehouse.select(*WAREHOUSE_COLUMNS).to(WAREHOUSE_SCHEMA)


def back_up(warehouse: DataFrame, backup: TargetTable) -> int:
    """Append a full snapshot to the backup table and return the snapshot's row count."""
    return backup.append(snapshot(warehouse)).n_rows


def compact(backup: DataFrame, warehouse: DataFrame, target: TargetTable) -> None:
    """Write the deduplicated backup rows with an `n_copies` count and an `is_current` flag."""
    compacted = (
        count_sides(backup, warehouse, WAREHOUSE_COLUMNS)
        .where(F.col("n_old") > 0)
        .select(
            *WAREHOUSE_COLUMNS,
            F.col("n_old").alias("n_copies"),
            (F.col("n_new") > 0).alias("is_current"),
        )
    )
    batch = write_batch(compacted, target.new_folder())
    n_copies = batch.read().agg(F.sum("n_copies")).first()[0] or 0
    n_rows = backup.count()
    if n_copies != n_rows:
        raise CompactionMismatchError(
            f"{n_copies} copies were counted for {n_rows} backup rows"
        )
    target.replace(batch)


def restore_missing_codes(backup: DataFrame, warehouse: TargetTable) -> DataFrame:
    """Append backup rows for codes missing from the warehouse and return the restored rows.

    Snapshots have no timestamp, so every distinct version of a missing code is restored once.
    """
    return warehouse.append(
        find_uncovered_rows(backup, warehouse.read(), "codigo").distinct()
    ).read()
