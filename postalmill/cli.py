"""Command-line interface. Secrets come from the environment or from files, never from arguments."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Sequence
from contextlib import nullcontext
from pathlib import Path

from postalmill.plans import backups, loads, publication, refresh, staging
from postalmill.plans.runs import STAGES, PipelineRun
from postalmill.queries.catalog import QUERIES
from postalmill.schemas import (
    BACKUP,
    SOURCE_TABLES,
    WAREHOUSE,
    WAREHOUSE_PARTITION_EXPR,
    WAREHOUSE_SCHEMA,
)
from postalmill.session import TIME_LIMIT_SECONDS, build_session
from postalmill.sources.database import Database, DatabaseTable
from postalmill.sources.fixed_paths import ParquetTable
from postalmill.sources.folders import Folder, releasing_scratch
from postalmill.sources.inputs import as_file_lines, read_sources
from postalmill.sources.tables import Table, TargetTable

SALT_ENV_VAR = "POSTALMILL_SALT"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then clean up its intermediate results."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("postalmill").setLevel(logging.INFO)
    needs_spark = options.command is not list_queries
    with releasing_scratch(build_session()) if needs_spark else nullcontext():
        options.command(options)


def list_queries(_: argparse.Namespace) -> None:
    """List the available queries and their descriptions."""
    for name, query in QUERIES.items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def run_query(options: argparse.Namespace) -> None:
    """Run a query on an input folder, and show or store its result."""
    query = QUERIES[options.name]
    parameters = inspect.signature(query).parameters
    query_kwargs = {}
    if "work_dir" in parameters:
        query_kwargs["work_dir"] = options.work_dir
    elif options.work_dir:
        raise SystemExit(
            f"{options.name} describes the input files; leave out --work-dir"
        )
    if "salt" in parameters:
        query_kwargs["salt"] = _salt()
    result = query(build_session(), options.data_dir, **query_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def run_stages(options: argparse.Namespace) -> None:
    """Back up, import, build, export and reload. Reuse a run id to resume that run."""
    salt, work_dir = _salt(), _get_work_dir(options)
    tables = (
        _get_warehouse_table(options, work_dir, name) for name in (WAREHOUSE, BACKUP)
    )
    run_kwargs = {
        "stages": options.stages,
        "table_names": options.tables,
    } | _build_options(options)
    run = PipelineRun(options.run_id, options.data_dir, work_dir, *tables, **run_kwargs)
    for stage, counts in run.execute(salt).items():
        print(json.dumps({"stage": stage} | counts._asdict()))


def publish(options: argparse.Namespace) -> None:
    """Build the dimension, export it to a fixed path and load a table that other tools can read."""
    salt, work_dir = _salt(), _get_work_dir(options)
    if options.staging:
        sources = refresh.snapshot_sources(work_dir.spark, options.staging)
    else:
        sources = read_sources(work_dir.spark, options.data_dir)
    if options.warehouse:
        table = _get_warehouse_table(options, work_dir, WAREHOUSE)
    else:
        table = ParquetTable(
            Folder(work_dir.spark, options.table_dir), options.table_name
        )
    export_dir = Folder(work_dir.spark, options.export)
    quarantine = Table(work_dir / "quarantine/publication")
    manifest = publication.publish(
        sources, salt, export_dir, table, quarantine, **_build_options(options)
    )
    manifest.orderBy("uf").show(100)


def load_files(options: argparse.Namespace) -> None:
    """Overwrite the warehouse table with records from semicolon-delimited files."""
    work_dir = _get_work_dir(options)
    lines = as_file_lines(work_dir.spark.read.text(options.files))
    warehouse = _get_warehouse_table(options, work_dir, WAREHOUSE)
    quarantine = Table(work_dir / "quarantine/lines")
    try:
        counts = loads.reload_from_lines(
            lines, warehouse, quarantine, options.max_rejected
        )
    except loads.TooManyRejectedLinesError as error:
        raise SystemExit(
            f"{error}. See quarantine/lines, or raise --max-rejected."
        ) from error
    print(json.dumps(counts._asdict()))


def back_up(options: argparse.Namespace) -> None:
    """Append a snapshot of the warehouse table to its backup table."""
    work_dir = _get_work_dir(options)
    warehouse, backup = (
        _get_warehouse_table(options, work_dir, name) for name in (WAREHOUSE, BACKUP)
    )
    print(json.dumps({"n_rows": backups.back_up(warehouse.read(), backup)}))


def import_database(options: argparse.Namespace) -> None:
    """Copy tables from a source database into new tables in a staging database."""
    work_dir = _get_work_dir(options)
    reports = staging.import_tables(
        {
            name: DatabaseTable(work_dir.spark, options.source, name).read()
            for name in options.tables
        },
        staging=lambda name: DatabaseTable(work_dir.spark, options.staging, name),
        quarantine=lambda name: Table(work_dir / "quarantine" / name),
    )
    for report in reports:
        print(json.dumps(report._asdict()))


def refresh_database(options: argparse.Namespace) -> None:
    """Refresh the warehouse table from the source tables of a staging database."""
    salt, work_dir = _salt(), _get_work_dir(options)
    warehouse = _get_warehouse_table(options, work_dir, WAREHOUSE)
    outputs = (
        warehouse,
        Table(work_dir / "quarantine/refresh"),
        Table(work_dir / "export", "text"),
    )
    counts = refresh.refresh_from_database(
        work_dir.spark, options.staging, salt, *outputs, options.time_limit or None
    )
    print(json.dumps(counts._asdict()))


def _salt() -> str:
    if salt := os.environ.get(SALT_ENV_VAR):
        return salt
    raise SystemExit(
        f"set {SALT_ENV_VAR} to the secret from which street tokens are made"
    )


def _build_options(options: argparse.Namespace) -> dict:
    return {
        "ignore_case": options.ignore_case,
        "crlf": options.crlf,
        "timeout_seconds": options.time_limit or None,
    }


def _get_work_dir(options: argparse.Namespace) -> Folder:
    return Folder(build_session(), options.work_dir)


def _get_warehouse_table(
    options: argparse.Namespace, work_dir: Folder, name: str
) -> TargetTable:
    if options.warehouse:
        return DatabaseTable(
            work_dir.spark, options.warehouse, name, WAREHOUSE_SCHEMA.names
        )
    partition_expr = WAREHOUSE_PARTITION_EXPR if name == WAREHOUSE else None
    return Table(work_dir / name).create_if_missing(
        WAREHOUSE_SCHEMA, layout=partition_expr
    )


def _load_database_config(path: str) -> Database:
    try:
        return Database(**json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot use {path}: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    database_spec = {"type": _load_database_config, "metavar": "DATABASE.json"}
    arg_specs = {
        "name": {"choices": QUERIES, "metavar": "NAME", "help": "see the list command"},
        "files": {"nargs": "+", "help": "files, folders or globs"},
        "--data-dir": {"required": True, "help": "the folder of the input tables"},
        "--work-dir": {
            "required": True,
            "help": "the folder for the tables that jobs write",
        },
        "--output": {"help": "a new folder for the result as Parquet"},
        "--run-id": {"required": True, "help": "a name for this run, such as its date"},
        "--stages": {"nargs": "+", "choices": STAGES, "default": STAGES},
        "--tables": {
            "nargs": "+",
            "default": SOURCE_TABLES,
            "help": "the tables to import",
        },
        "--max-rejected": {
            "type": float,
            "default": 5,
            "help": "in percent of lines; default 5",
        },
        "--source": database_spec
        | {"required": True, "help": "the database to copy from"},
        "--staging": database_spec | {"required": True, "help": "the staging database"},
        "--warehouse": database_spec
        | {"help": "the warehouse database; by default the work folder"},
        "--export": {
            "required": True,
            "help": "the folder at which other tools read the export",
        },
        "--table-dir": {
            "help": "the folder at which other tools read the table as Parquet"
        },
        "--table-name": {"help": "a name for that folder in Spark's catalog"},
        "--ignore-case": {
            "action": "store_true",
            "help": "ignore case and trailing spaces",
        },
        "--crlf": {
            "action": "store_true",
            "help": "end the export's lines as on Windows",
        },
        "--time-limit": {
            "type": float,
            "default": TIME_LIMIT_SECONDS,
            "help": "seconds for the build; default %(default)s, 0 for no limit",
        },
    }
    build_flags = "--work-dir --ignore-case --crlf --time-limit"
    commands = {
        "list": (list_queries, ""),
        "query": (run_query, "name --data-dir --output"),
        "run": (
            run_stages,
            f"--run-id --data-dir --warehouse --stages --tables {build_flags}",
        ),
        "publish": (
            publish,
            f"--data-dir|--staging --table-dir|--warehouse --table-name --export {build_flags}",
        ),
        "load": (load_files, "files --work-dir --warehouse --max-rejected"),
        "backup": (back_up, "--work-dir --warehouse"),
        "import-database": (import_database, "--source --staging --work-dir --tables"),
        "refresh-database": (
            refresh_database,
            "--staging --work-dir --warehouse --time-limit",
        ),
    }
    parser = argparse.ArgumentParser(prog="postalmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, flags) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag in flags.split():
            if "|" not in flag:
                subparser.add_argument(flag, **arg_specs[flag])
                continue
            exclusive_group = subparser.add_mutually_exclusive_group(required=True)
            for alternative in flag.split("|"):
                exclusive_group.add_argument(
                    alternative, **arg_specs[alternative] | {"required": False}
                )
    subparsers.choices["query"].add_argument(
        "--work-dir", help=arg_specs["--work-dir"]["help"]
    )
    return parser
