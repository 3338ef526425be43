"""Resumable end-to-end publication pipeline: backup, import, build, export and reload."""

import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from postalmill.plans import backups, exports, loads, staging
from postalmill.plans.dimension import build_dimension, build_dimension_ignoring_case
from postalmill.schemas import SOURCE_TABLES
from postalmill.session import time_limit
from postalmill.sources.batches import LoadCounts, write_batch
from postalmill.sources.folders import Folder
from postalmill.sources.inputs import (
    as_file_lines,
    discover_tables,
    read_sources,
    apply_declared_schemas,
)
from postalmill.sources.tables import IdempotencyKey, Table, TargetTable

STAGES = ("backup", "import", "build", "export", "reload")


@dataclass(frozen=True)
class PipelineRun:
    """A pipeline run identified by `run_id`. Re-executing it resumes at the first incomplete stage.

    `home` holds the staging tables, the built dimension, the export, the quarantine tables and a
    journal of each run's completed stages. Stages commit their output atomically, so partial
    writes are never visible and an incomplete stage is safe to retry.

    If 'import' is skipped, the dimension is built directly from `source_dir`. If 'build' or
    'export' is skipped, later stages use a previous run's output in `home`. `timeout_seconds`
    applies to the build. Database backup tables do not record an idempotency key, so a failure
    between the backup commit and the journal write causes a duplicate snapshot on retry.
    """

    run_id: str
    source_dir: str
    home: Folder
    warehouse: TargetTable
    backup: TargetTable
    stages: Collection[str] = STAGES
    table_names: Sequence[str] = SOURCE_TABLES
    ignore_case: bool = False
    crlf: bool = False
    timeout_seconds: float | None = None

    def __post_init__(self):
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", self.run_id):
            raise ValueError(
                f"run id {self.run_id!r} names folders: use letters, digits and ._-"
            )
        if unknown := set(self.stages) - set(STAGES):
            raise ValueError(f"unknown stages {sorted(unknown)}; choose from {STAGES}")

    def execute(
        self, salt: str, stop_after: str | None = None
    ) -> dict[str, LoadCounts]:
        """Run the pending stages in order, stopping at the first failure.

        Returns load counts per stage, including stages completed by earlier attempts.
        """
        actions: dict[str, Callable[[], LoadCounts]] = {
            "backup": self._back_up,
            "import": self._import,
            "build": self._build,
            "export": lambda: self._export(salt),
            "reload": self._reload,
        }
        journal = self.home / "journal" / self.run_id
        report = {}
        for stage in (stage for stage in STAGES if stage in self.stages):
            entry = journal.read_record(f"{stage}.json")
            if entry is None:
                entry = actions[stage]()._asdict()
                journal.add_record(f"{stage}.json", entry)
            report[stage] = LoadCounts(**entry)
            if stage == stop_after:
                break
        return report

    @property
    def dimension(self) -> Table:
        """The output of the 'build' stage."""
        return Table(self.home / "dimension")

    @property
    def export(self) -> Table:
        """The output of the 'export' stage."""
        return Table(self.home / "export", "text")

    def staged(self, name: str) -> Table:
        """Return the staging table for a source table."""
        return Table(self.home / "staging" / name)

    def quarantine(self, name: str) -> Table:
        """Return this run's quarantine table for a source table name, 'export' or 'reload'."""
        return Table(self.home / "quarantine" / self.run_id / name)

    def _back_up(self) -> LoadCounts:
        if not isinstance(self.backup, Table):
            return LoadCounts(backups.back_up(self.warehouse.read(), self.backup))
        # File-based tables record an idempotency key, in case of failure before the journal write.
        snapshot = backups.snapshot(self.warehouse.read())
        appended = self.backup.append_once(
            snapshot, IdempotencyKey(f"run {self.run_id}")
        )
        return LoadCounts(appended.n_rows if appended else snapshot.count())

    def _import(self) -> LoadCounts:
        tables = discover_tables(self.home.spark, self.source_dir, self.table_names)
        results = staging.import_tables(tables, self.staged, self.quarantine)
        return LoadCounts(
            sum(result.n_loaded for result in results),
            sum(result.n_rejected for result in results),
        )

    def _build(self) -> LoadCounts:
        if "import" in self.stages:
            staged = {name: self.staged(name).read() for name in SOURCE_TABLES}
            sources = apply_declared_schemas(staged)
        else:
            sources = read_sources(self.home.spark, self.source_dir)
        build = build_dimension_ignoring_case if self.ignore_case else build_dimension
        with time_limit(self.home.spark, self.timeout_seconds):
            batch = write_batch(build(sources), self.dimension.new_folder())
        return LoadCounts(self.dimension.replace(batch).n_rows)

    def _export(self, salt: str) -> LoadCounts:
        df = self.dimension.read()
        quarantine = self.quarantine("export")
        return exports.export_dimension(df, salt, self.export, quarantine, self.crlf)

    def _reload(self) -> LoadCounts:
        lines = as_file_lines(self.export.read())
        return loads.reload_from_lines(lines, self.warehouse, self.quarantine("reload"))
