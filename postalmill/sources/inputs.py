"""Readers for input folders, in which each table is a Parquet file or folder `<name>.parquet`."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from postalmill.schemas import SCHEMAS, SOURCE_TABLES
from postalmill.session import run_concurrently

Sources = Mapping[str, DataFrame]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in an input folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a postal directory table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Read the six source tables with their declared schemas, keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in SOURCE_TABLES}


def discover_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> Sources:
    """Read the named tables with schemas inferred from their files, keyed by lowercase name."""
    paths = {name: table_path(data_dir, name) for name in map(str.lower, names)}
    read_tasks = (partial(spark.read.parquet, path) for path in paths.values())
    return dict(zip(paths, run_concurrently(spark, *read_tasks)))


def apply_declared_schemas(tables: Sources) -> Sources:
    """Conform the six staged source tables to their declared column names and types.

    Missing columns are skipped, so only jobs that need them fail.
    """

    def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
        existing_columns = {name.lower() for name in df.columns}
        fields = (field for field in schema if field.name in existing_columns)
        return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])

    return {name: cast_to_schema(tables[name], SCHEMAS[name]) for name in SOURCE_TABLES}


def as_file_lines(text_df: DataFrame) -> DataFrame:
    """Convert the output of `spark.read.text` to the schema that the load jobs expect.

    `line_id` is unique and increases monotonically within each file split.
    """
    return text_df.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.input_file_name().alias("file_name"),
        text_df[0].alias("line_text"),
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame, such as a run report, from literals to avoid a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.sql("SELECT 1").select(
        F.inline(records.cast(ArrayType(schema.toNullable())))
    )
