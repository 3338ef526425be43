"""Merge-on-read upserts whose cost scales with batch size rather than table size."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from postalmill.sources.batches import Batch
from postalmill.sources.tables import IdempotencyKey, Table

MAX_UNMERGED_BATCHES = 32


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that appends updates on write and merges them on read.

    `merge` must return the same rows whether it is applied to all updates at once or incrementally.
    The table is compacted when it exceeds `max_unmerged` batches, which keeps reads cheap.
    """

    table: Table
    merge: Callable[[DataFrame], DataFrame]
    max_unmerged: int = MAX_UNMERGED_BATCHES

    def read(self) -> DataFrame:
        """Read the table with all updates merged."""
        return self.merge(self.table.read())

    def upsert(self, updates: DataFrame | Batch, write_key: IdempotencyKey) -> None:
        """Append a batch of updates idempotently, and compact the table if needed."""
        self.table.append_once(updates, write_key)
        if len(self.table.folders) > self.max_unmerged:
            self.table.replace(self.read())
