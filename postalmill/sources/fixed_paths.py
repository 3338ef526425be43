"""Output published at a fixed path, so that other tools can read it without this library.

A new version is staged next to the target path and swapped in with two renames. The previous
version is retained under `_<name>.editions`. Requires a file system with atomic folder renames.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from postalmill.sources.batches import Batch, write_batch
from postalmill.sources.folders import Folder

_PUBLISH_MARKER_FILE = "_published.json"


def new_draft_folder(target: Folder) -> Folder:
    """Return a new staging folder for the next version of `target`.

    Raises FileExistsError if `target` exists and is not a previously published version.
    """
    if target.exists() and target.read_record(_PUBLISH_MARKER_FILE) is None:
        raise FileExistsError(
            f"{target.path} exists and was not published by this library"
        )
    return _versions_folder(target).fresh("draft")


def publish_draft(draft: Folder, target: Folder) -> None:
    """Move a completed draft to `target`, restoring the previous version on failure."""
    draft.add_record(_PUBLISH_MARKER_FILE, {})
    if not target.exists():
        draft.move_to(target)
        return
    backup = _versions_folder(target).fresh("replaced")
    target.move_to(backup)
    try:
        draft.move_to(target)
    except Exception:
        backup.move_to(target)
        raise


@dataclass(frozen=True)
class ParquetTable:
    """A plain folder of Parquet files, optionally registered in the Spark catalog as `name`."""

    folder: Folder
    name: str | None = None

    def read(self) -> DataFrame:
        """Read the table. The DataFrame is valid only until the table is next replaced."""
        return self.folder.spark.read.parquet(self.folder.path)

    def new_folder(self) -> Folder:
        """Return a staging folder from which a batch can be published without a rewrite."""
        return new_draft_folder(self.folder)

    def replace(self, rows: DataFrame | Batch) -> Batch:
        """Overwrite the table with a DataFrame, or with a batch written to a `new_folder`."""
        batch = (
            rows if isinstance(rows, Batch) else write_batch(rows, self.new_folder())
        )
        publish_draft(batch.folder, self.folder)
        if self.name:
            spark = self.folder.spark
            sql_args = {"name": self.name}
            location = self.folder.qualified().replace("\\", "\\\\").replace("'", "\\'")
            for statement in (
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) USING parquet LOCATION '{location}'",
                f"ALTER TABLE IDENTIFIER(:name) SET LOCATION '{location}'",
                "REFRESH TABLE IDENTIFIER(:name)",
            ):
                spark.sql(statement, sql_args)
        return replace(batch, folder=self.folder)


def _versions_folder(target: Folder) -> Folder:
    parent, _, name = target.qualified().rpartition("/")
    return Folder(target.spark, f"{parent}/_{name}.editions")
