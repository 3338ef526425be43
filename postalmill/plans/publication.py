"""Publish the dimension for downstream tools: an export, a table and a manifest to verify both.

The manifest is stored as JSON in the export folder and has one row per state: `n_rows`, `n_bytes`
(sum of line sizes) and `checksum` (sum of line CRC-32s). Both sums include line terminators.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postalmill.functions.delimited import SEPARATOR
from postalmill.functions.text import empty_to_null
from postalmill.operators.compare import compute_fingerprint
from postalmill.plans.dimension import build_dimension, build_dimension_ignoring_case
from postalmill.plans.exports import (
    ExportMismatch,
    as_line,
    dimension_lines,
    write_lines,
)
from postalmill.plans.loads import parse_lines
from postalmill.schemas import STREETS, WAREHOUSE_COLUMNS
from postalmill.session import TIME_LIMIT_SECONDS, run_concurrently, time_limit
from postalmill.sources.batches import Batch, write_batch
from postalmill.sources.fixed_paths import ParquetTable, new_draft_folder, publish_draft
from postalmill.sources.folders import Folder
from postalmill.sources.inputs import Sources
from postalmill.sources.tables import TargetTable
from postalmill.sources.text_files import ALL_FILES

MANIFEST_FOLDER = "_about/manifest"
_MANIFEST_SCHEMA = "uf string, n_rows bigint, n_bytes bigint, checksum bigint"


def publish(
    sources: Sources,
    salt: str,
    export: Folder,
    table: ParquetTable | TargetTable,
    quarantine: TargetTable,
    *,
    ignore_case: bool = False,
    crlf: bool = False,
    timeout_seconds: float | None = TIME_LIMIT_SECONDS,
) -> DataFrame:
    """Export the dimension to a fixed path, load the table from it and return the manifest.

    Both outputs are staged and validated first, so a failed or timed-out build changes neither.
    """
    spark = sources[STREETS].sparkSession
    draft_dir = new_draft_folder(export)
    batch_dir = table.new_folder()
    build = build_dimension_ignoring_case if ignore_case else build_dimension
    with time_limit(spark, timeout_seconds):
        export_batch, rejected, _ = write_lines(
            dimension_lines(build(sources), salt), draft_dir, crlf
        )
    parsed = parse_lines(export_batch.read().toDF("line_text")).select(
        *WAREHOUSE_COLUMNS
    )
    table_batch, *_ = run_concurrently(
        spark,
        lambda: write_batch(parsed, batch_dir),
        lambda: build_manifest(export_batch.read(), crlf).write.json(
            (export_batch.folder / MANIFEST_FOLDER).path
        ),
        lambda: quarantine.replace(rejected),
    )
    _validate_files(export_batch)
    validate_table(table_batch.read(), export_batch.folder, crlf)

    table.replace(table_batch)
    publish_draft(export_batch.folder, export)
    # A Parquet table reuses the files validated above, but a database may have altered values.
    if not isinstance(table, ParquetTable):
        validate_table(table.read(), export, crlf)
    return read_manifest(export)


def build_manifest(lines: DataFrame, crlf: bool) -> DataFrame:
    """Compute the row count, byte count and checksum of the export lines for each state."""
    line_bytes = F.concat("line", F.lit("\r\n" if crlf else "\n")).cast("binary")
    state = F.split_part(
        "line", F.lit(SEPARATOR), F.lit(WAREHOUSE_COLUMNS.index("uf") + 1)
    )
    return lines.groupBy(empty_to_null(state).alias("uf")).agg(
        F.count("*").alias("n_rows"),
        F.sum(F.length(line_bytes)).alias("n_bytes"),
        F.sum(F.crc32(line_bytes)).alias("checksum"),
    )


def read_manifest(export: Folder) -> DataFrame:
    """Read the manifest stored with an export."""
    return export.spark.read.json((export / MANIFEST_FOLDER).path, _MANIFEST_SCHEMA)


def validate_table(df: DataFrame, export: Folder, crlf: bool) -> None:
    """Raise ExportMismatch if the table's rows do not match the export's manifest."""
    actual = build_manifest(df.select(as_line(WAREHOUSE_COLUMNS)), crlf)
    if compute_fingerprint(actual) != compute_fingerprint(read_manifest(export)):
        raise ExportMismatch(f"the table differs from the manifest in {export.path}")


def _validate_files(batch: Batch) -> None:
    totals = read_manifest(batch.folder).agg(F.sum("n_rows"), F.sum("n_bytes")).first()
    expected = [total or 0 for total in totals]
    actual = [batch.n_rows, batch.folder.size(ALL_FILES)]
    if actual != expected:
        raise ExportMismatch(
            f"{batch.folder.path} has {actual} lines and bytes, not {expected}"
        )
