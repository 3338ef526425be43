"""Versioned file-based tables with atomic commits.

Spark's overwrite mode clears a folder before writing, so a failed job loses the table. Here Spark
always writes to a new folder under `data/`, and a small manifest under `versions/` then lists the
folders that make up the table. Until that manifest is committed, readers see the previous version.

Files are never modified or deleted in place. A table supports one writer at a time.
"""

from functools import cached_property
from typing import NamedTuple, Protocol
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from postalmill.operators.key_sets import KeySet
from postalmill.schemas import require_same_types
from postalmill.sources.batches import Batch, read_files, write_batch
from postalmill.sources.folders import Folder


class TargetTable(Protocol):
    """The interface that jobs require of a file-based or database table.

    Input columns are matched to the table's columns by position and must have the same types.
    """

    @property
    def schema(self) -> StructType:
        """The table's schema."""

    @property
    def layout(self) -> str | None:
        """The partition expression to use when staging a batch for this table."""

    def read(self) -> DataFrame:
        """Read the table."""

    def create_from(self, batch: Batch) -> None:
        """Create the table from the schema and rows of a batch."""

    def new_folder(self) -> Folder:
        """Return the preferred folder in which to stage a batch for this table."""

    def replace(self, rows: DataFrame | Batch) -> Batch:
        """Atomically overwrite the table with the given rows."""

    def append(self, rows: DataFrame | Batch) -> Batch:
        """Atomically append the given rows."""


class IdempotencyKey(NamedTuple):
    """Identifies one write of a run or stream, so that repeating the write is a no-op."""

    writer: str
    number: int = 0


class Table:
    """A versioned table in a folder. Its schema is set by `create`, or else by the first write."""

    def __init__(self, folder: Folder, file_format: str = "parquet"):
        self.spark = folder.spark
        self.file_format = file_format
        self._folder = folder
        self._versions = folder / "versions"

    @cached_property
    def _data(self) -> Folder:
        return Folder(self.spark, self._folder.qualified()) / "data"

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if the table does not exist."""
        latest_file = max(self._versions.names("*.json"), default="0")
        return int(latest_file.removesuffix(".json"))

    @property
    def schema(self) -> StructType:
        """The table's schema."""
        return StructType.fromJson(self._record(self.version)["schema"])

    @property
    def layout(self) -> str | None:
        """The SQL expression by which every write is partitioned, if any."""
        return self._current()[1].get("layout")

    @property
    def folders(self) -> list[str]:
        """The data paths of the current version: folders, or individual files after a merge."""
        return self._record(self.version)["folders"]

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of the current or an earlier version, unaffected by later writes."""
        manifest = self._record(version or self.version)
        return self._load(manifest["folders"], StructType.fromJson(manifest["schema"]))

    def has(self, write_key: IdempotencyKey) -> bool:
        """Return whether the write identified by `write_key` has already been committed."""
        return self._current()[1]["steps"].get(write_key.writer, -1) >= write_key.number

    def create(
        self, schema: StructType, files: str | None = None, layout: str | None = None
    ) -> "Table":
        """Create or replace the table, empty or over existing files, which are not copied."""
        folders = [Folder(self.spark, files).qualified()] if files else []
        manifest = {
            "schema": schema.toNullable().jsonValue(),
            "folders": folders,
            "steps": {},
        }
        self._publish(self.version, manifest | {"layout": layout})
        return self

    def create_if_missing(
        self, schema: StructType, files: str | None = None, layout: str | None = None
    ) -> "Table":
        """Like `create`, but leave an existing table unchanged."""
        return self if self.version else self.create(schema, files, layout)

    def create_from(self, batch: Batch) -> None:
        """Create or replace the table in one commit from a batch written to a `new_folder`."""
        self.create(
            batch.schema, batch.folder.path if batch.n_rows else None, batch.layout
        )

    def new_folder(self) -> Folder:
        """Return a staging folder from which a batch can be committed without a rewrite."""
        return self._data.fresh("rows")

    def replace(self, rows: DataFrame | Batch) -> Batch:
        """Overwrite the table with the given rows."""
        version, manifest = self._current()
        return self._add(rows, version, manifest | {"folders": []})

    def append(self, rows: DataFrame | Batch) -> Batch:
        """Append rows to the table."""
        return self._add(rows, *self._current())

    def append_once(
        self, rows: DataFrame | Batch, write_key: IdempotencyKey
    ) -> Batch | None:
        """Append rows idempotently, skipping the write if `write_key` is already committed."""
        if self.has(write_key):
            return None
        version, manifest = self._current()
        return self._add(
            rows, version, manifest | {"steps": manifest["steps"] | dict([write_key])}
        )

    def merge(
        self, keys: DataFrame | KeySet, rows: DataFrame, predicate: Column | None = None
    ) -> None:
        """Delete the rows that match `keys` on all key columns, and insert `rows`.

        Matching is null-safe. Only files containing a deleted row are rewritten. `predicate` must
        hold for every row to be deleted; it lets the scan for those rows skip most of the table.
        """
        keys = keys if isinstance(keys, KeySet) else KeySet(keys)
        version, manifest = self._current()
        schema = self._accept(rows.schema, manifest)
        retained_paths = manifest["folders"]
        touched_files = set()
        if retained_paths:
            existing_df = self._load(retained_paths, schema)
            candidates_df = (
                existing_df if predicate is None else existing_df.where(predicate)
            )
            key_paths_df = candidates_df.select(*keys.columns, "_metadata.file_path")
            matched_df = keys.matched(key_paths_df).select("file_path")
            touched_files = {
                _normalize_path(path) for (path,) in matched_df.distinct().collect()
            }
            if touched_files:
                files = set(map(_normalize_path, existing_df.inputFiles()))
                if not touched_files <= files:
                    raise RuntimeError(
                        f"{min(touched_files - files)} is not among the table's files"
                    )
                retained_paths = sorted(files - touched_files)
        rewrite_df = self._load(sorted(touched_files), schema)
        self._add(
            keys.unmatched(rewrite_df).union(rows),
            version,
            manifest | {"folders": retained_paths},
        )

    def restore(self, version: int) -> None:
        """Roll back to an earlier version without moving any data."""
        self._publish(self.version, self._record(version))

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and failed writes, for a retention policy to delete."""
        active_paths = self.folders
        all_paths = [(self._data / name).path for name in self._data.names("*")]
        return [
            path
            for path in all_paths
            if not any(active.startswith(path) for active in active_paths)
        ]

    def _add(self, rows: DataFrame | Batch, version: int, manifest: dict) -> Batch:
        schema = self._accept(rows.schema, manifest)
        batch = self._own_batch(rows, schema, manifest.get("layout"))
        folders = manifest["folders"] + ([batch.folder.path] if batch.n_rows else [])
        self._publish(
            version, manifest | {"schema": schema.jsonValue(), "folders": folders}
        )
        return batch

    def _own_batch(
        self, rows: DataFrame | Batch, schema: StructType, layout: str | None
    ) -> Batch:
        if isinstance(rows, Batch):
            is_in_data_folder = rows.folder.path.startswith(f"{self._data.path}/")
            is_compatible = (
                rows.schema.names == schema.names
                and rows.file_format == self.file_format
            )
            if is_in_data_folder and is_compatible and rows.layout == layout:
                return rows
            rows = rows.read()
        return write_batch(
            rows.toDF(*schema.names), self.new_folder(), self.file_format, layout
        )

    @staticmethod
    def _accept(input_schema: StructType, manifest: dict) -> StructType:
        if manifest["schema"] is None:
            return input_schema.toNullable()
        schema = StructType.fromJson(manifest["schema"])
        require_same_types(input_schema, schema)
        return schema

    def _load(self, folders: list[str], schema: StructType) -> DataFrame:
        return read_files(self.spark, folders, schema, self.file_format)

    def _current(self) -> tuple[int, dict]:
        version = self.version
        if not version:
            return 0, {"schema": None, "folders": [], "steps": {}}
        return version, self._record(version)

    def _record(self, version: int) -> dict:
        manifest = self._versions.read_record(f"{version:010d}.json")
        if manifest is None:
            raise FileNotFoundError(
                f"no table version {version} in {self._versions.path}"
            )
        return manifest

    def _publish(self, previous_version: int, manifest: dict) -> None:
        self._versions.add_record(f"{previous_version + 1:010d}.json", manifest)


def _normalize_path(uri: str) -> str:
    """Normalize a file URI, since Spark reports the same file in several forms."""
    return unquote(uri).replace(":///", ":/", 1)
