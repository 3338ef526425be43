"""Access to a query's input tables and output locations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from postalmill.plans.dimension import build_dimension
from postalmill.schemas import (
    SCHEMAS,
    SOURCE_TABLES,
    WAREHOUSE,
    WAREHOUSE_PARTITION_EXPR,
)
from postalmill.sources.batches import write_batch
from postalmill.sources.folders import Folder, scratch_folder
from postalmill.sources.inputs import Sources, read_table, table_path
from postalmill.sources.tables import Table
from postalmill.streaming.runner import read_parquet_stream

# Public salts for test runs. They provide no security; pass a secret salt for real data.
PUBLIC_SALT = "public-test-salt"
NEXT_PUBLIC_SALT = "public-test-salt-2"


class Workspace:
    """A read-only input directory paired with a work directory for all outputs."""

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._folder = Folder(spark, work_dir) if work_dir else None

    @property
    def folder(self) -> Folder:
        """The work directory. Defaults to a scratch directory allocated on first access."""
        self._folder = self._folder or scratch_folder(self.spark, "work")
        return self._folder

    def read(self, name: str) -> DataFrame:
        """Read an input table, preferring the version in the work directory if one exists."""
        if self._folder and (table := self.table(name)).version:
            return table.read()
        return read_table(self.spark, self.data_dir, name)

    def sources(self) -> Sources:
        """Return the six source tables, keyed by name."""
        return {name: self.read(name) for name in SOURCE_TABLES}

    def dimension(self, states: Sequence[str] | None = None) -> DataFrame:
        """Build the dimension from the source tables, optionally filtered to the given states."""
        return build_dimension(self.sources(), states)

    def feed(self, name: str) -> DataFrame:
        """Read an input table as a file stream."""
        # File streams require a directory or glob. This glob matches a single file or a directory.
        return read_parquet_stream(
            self.spark, table_path(self.data_dir, f"{{{name}}}"), SCHEMAS[name]
        )

    def table(self, name: str, file_format: str = "parquet") -> Table:
        """Return a handle to a table in the work directory."""
        return Table(self.folder / name, file_format)

    def copy_of(self, name: str) -> Table:
        """Return a working copy of an input table, initialized from its files if missing."""
        source_path = table_path(self.data_dir, name)
        partition_expr = WAREHOUSE_PARTITION_EXPR if name == WAREHOUSE else None
        return self.table(name).create_if_missing(
            SCHEMAS[name], source_path, partition_expr
        )

    def warehouse_by_state(self) -> Table:
        """Return the warehouse for partial updates, partitioning its initial copy by state."""
        table = self.table(WAREHOUSE)
        if not table.version:
            df = self.read(WAREHOUSE)
            table.create_from(
                write_batch(df, table.new_folder(), layout=WAREHOUSE_PARTITION_EXPR)
            )
        return table

    def quarantine(self, name: str) -> Table:
        """Return the named quarantine table for rejected rows."""
        return self.table(f"quarantine/{name}")

    def checkpoint(self, name: str) -> Folder:
        """Return the checkpoint directory for a streaming query."""
        return self.folder / "checkpoints" / name
