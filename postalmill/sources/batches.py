"""Batches of rows, each written once to its own folder.

A batch survives executor loss, provides its row count without another scan, and gives the optimizer
accurate size statistics. It becomes part of a table only when the table commits it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postalmill.session import run_concurrently
from postalmill.sources.folders import Folder, scratch_folder
from postalmill.sources.inputs import create_literal_df
from postalmill.sources.text_files import read_lines


@dataclass(frozen=True)
class Batch:
    """The output files of one completed write.

    `layout` is the SQL expression by which the files are partitioned.
    """

    folder: Folder
    schema: StructType
    n_rows: int
    file_format: str = "parquet"
    layout: str | None = None

    def read(self) -> DataFrame:
        """Read the batch using the folder's Spark session."""
        paths = [self.folder.path] if self.n_rows else []
        return read_files(self.folder.spark, paths, self.schema, self.file_format)


class LoadCounts(NamedTuple):
    """The number of rows a job loaded and the number it rejected."""

    n_rows: int
    n_rejected: int = 0


class ValidationResult(NamedTuple):
    """Accepted rows to load, rejected rows to quarantine, and their counts."""

    accepted: Batch
    rejected: DataFrame
    counts: LoadCounts


def read_files(
    spark: SparkSession, paths: Sequence[str], schema: StructType, file_format: str
) -> DataFrame:
    """Read files and folders that were written as batches."""
    if not paths:
        return create_literal_df(spark, [], schema)
    if file_format == "text":
        return read_lines(spark, paths).toDF(*schema.names)
    return spark.read.load(list(paths), file_format, schema, recursiveFileLookup=True)


def write_batch(
    rows: DataFrame,
    folder: Folder,
    file_format: str = "parquet",
    layout: str | None = None,
) -> Batch:
    """Write rows to a new folder, counting them in the same pass."""
    observation = Observation()
    _save(
        rows.observe(observation, F.count("*").alias("n_rows")),
        folder,
        file_format,
        layout,
    )
    return Batch(folder, rows.schema, observation.get["n_rows"], file_format, layout)


def materialize(rows: DataFrame) -> Batch:
    """Truncate a DataFrame's lineage by writing it to the cluster's shared scratch space."""
    return write_batch(rows, scratch_folder(rows.sparkSession, "rows"))


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently and read them back."""
    write_tasks = (partial(materialize, df) for df in dfs)
    return [
        batch.read() for batch in run_concurrently(dfs[0].sparkSession, *write_tasks)
    ]


def write_split_batches(
    rows: DataFrame,
    flag_column: str,
    folder: Folder,
    file_format: str = "parquet",
    layout: str | None = None,
) -> tuple[Batch, Batch]:
    """Split rows on `flag_column` in one write and return the (false, true) batches."""
    observation = Observation()
    counts = F.count_if(~F.col(flag_column)).alias("false"), F.count_if(
        flag_column
    ).alias("true")
    _save(rows.observe(observation, *counts), folder, file_format, layout, flag_column)
    schema = rows.drop(flag_column).schema
    row_counts = observation.get
    unflagged, flagged = (
        Batch(
            folder / f"{flag_column}={value}",
            schema,
            row_counts[value],
            file_format,
            layout,
        )
        for value in ("false", "true")
    )
    return unflagged, flagged


def validate_rows(
    rows: DataFrame,
    is_invalid: Column,
    folder: Folder,
    accepted_columns: Sequence[Column | str] = ("*",),
    rejected_columns: Sequence[Column | str] = ("*",),
    layout: str | None = None,
) -> ValidationResult:
    """Split rows into accepted and rejected in one pass, selecting the given columns for each.

    If `folder` is inside the target table, the accepted batch is committed without a rewrite, so
    the loaded rows are exactly those that were validated.
    """
    is_invalid = F.coalesce(is_invalid, F.lit(False))
    details = F.when(is_invalid, F.struct(*rejected_columns)).alias("_details")
    flagged_df = rows.select(
        *accepted_columns, details, is_invalid.alias("is_rejected")
    )
    valid, invalid = write_split_batches(
        flagged_df, "is_rejected", folder, layout=layout
    )
    accepted = Batch(valid.folder, valid.schema[:-1], valid.n_rows, layout=layout)
    return ValidationResult(
        accepted,
        invalid.read().select("_details.*"),
        LoadCounts(valid.n_rows, invalid.n_rows),
    )


def _save(
    rows: DataFrame,
    folder: Folder,
    file_format: str,
    layout: str | None,
    *partition_by: str,
) -> None:
    if layout:
        rows = rows.withColumn("shard", F.expr(layout))
        partition_by = (*partition_by, "shard")
    rows.write.save(folder.path, file_format, partitionBy=list(partition_by))
