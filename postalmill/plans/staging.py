"""Copy source tables to staging with a fixed set of data types and a maximum string length.

This module is independent of the postal schemas. Columns and types are discovered at runtime.
"""

from collections.abc import Callable
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from postalmill.operators.joins import union_all
from postalmill.schemas import require_same_types, text_columns
from postalmill.session import run_concurrently
from postalmill.sources.batches import (
    LoadCounts,
    ValidationResult,
    validate_rows,
    write_batch,
)
from postalmill.sources.inputs import Sources
from postalmill.sources.tables import TargetTable

MAX_CHARS = 255
TEXT_TYPE = f"NVARCHAR({MAX_CHARS})"

# Spark types preserved in staging, mapped to their SQL types. All others are converted to string.
SQL_TYPE_MAPPING = {
    IntegerType: "INT",
    DoubleType: "FLOAT",
    BooleanType: "BIT",
    TimestampType: "DATETIME",
    TimestampNTZType: "DATETIME",
}


class TableImportResult(NamedTuple):
    """Column and row counts from importing one source table."""

    table_name: str
    n_columns: int
    n_read: int
    n_loaded: int
    n_rejected: int


def conform_types(df: DataFrame) -> DataFrame:
    """Cast all columns to staging types without truncating values or dropping rows."""
    return df.select(
        [_cast_to_staging_type(field).alias(field.name) for field in df.schema]
    )


def append_by_position(
    df: DataFrame,
    target: TargetTable,
    quarantine: TargetTable,
    max_chars: int = MAX_CHARS,
) -> LoadCounts:
    """Append rows to an existing table, matching columns by position.

    Rows with a string longer than `max_chars` are quarantined rather than truncated.
    """
    schema = target.schema
    require_same_types(df.schema, schema)
    validation = _validate_lengths(df.toDF(*schema.names), target, max_chars)
    quarantine.append(validation.rejected)
    target.append(validation.accepted)
    return validation.counts


def import_tables(
    tables: Sources,
    staging: Callable[[str], TargetTable],
    quarantine: Callable[[str], TargetTable],
) -> list[TableImportResult]:
    """Create and load a staging table for each source table, processing tables concurrently.

    `staging` and `quarantine` map a source table name to its destination table. A staging table is
    modified only after its source has been fully read, so a failed import preserves existing rows.
    """

    def import_table(name: str) -> TableImportResult:
        df = conform_types(tables[name])
        target = staging(name)
        quarantine_table = quarantine(name)
        validation = _validate_lengths(df, target, MAX_CHARS)
        quarantine_table.create_from(
            write_batch(validation.rejected, quarantine_table.new_folder())
        )
        target.create_from(validation.accepted)
        return TableImportResult(
            name, len(df.columns), sum(validation.counts), *validation.counts
        )

    if not tables:
        return []
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(spark, *(partial(import_table, name) for name in tables))


def profile_schema(tables: Sources) -> DataFrame:
    """Profile each column's staging type, null count and string lengths in one pass per table."""
    return union_all(
        df.agg(F.array(*_build_profile_exprs(df.schema)).alias("columns")).select(
            F.lit(name).alias("table_name"), F.inline("columns")
        )
        for name, df in tables.items()
    )


def find_length_violations(tables: Sources, max_chars: int = MAX_CHARS) -> DataFrame:
    """Report strings longer than `max_chars`, identifying each row by its first column."""
    violations = []
    for name, df in tables.items():
        too_long = (
            _exceeds_length(_quoted_column(column), max_chars)
            for column in text_columns(df.schema)
        )
        violations.append(
            df.where(reduce(or_, too_long, F.lit(False))).select(
                F.lit(name).alias("table_name"),
                df[0].alias("record_nu"),
                explode_text_lengths(df),
            )
        )
    return union_all(violations).where(F.col("n_chars") > max_chars)


def explode_text_lengths(df: DataFrame) -> Column:
    """Return an expression that emits one (`column_name`, `n_chars`) row per string column."""
    lengths = (
        F.struct(F.lit(name.lower()), F.length(_quoted_column(name)))
        for name in text_columns(df.schema)
    )
    return F.inline(
        F.array(*lengths).cast("array<struct<column_name: string, n_chars: int>>")
    )


def _validate_lengths(
    df: DataFrame, target: TargetTable, max_chars: int
) -> ValidationResult:
    too_long = (
        _exceeds_length(_quoted_column(name), max_chars)
        for name in text_columns(df.schema)
    )
    return validate_rows(df, reduce(or_, too_long, F.lit(False)), target.new_folder())


def _quoted_column(name: str) -> Column:
    """Return a backtick-quoted column, as source names may contain dots or special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def _exceeds_length(text: Column, max_chars: int) -> Column:
    # Check the byte length first: it needs no string scan and rules out nearly every value.
    return (F.octet_length(text) > max_chars) & (F.length(text) > max_chars)


def _cast_to_staging_type(field: StructField) -> Column:
    column = _quoted_column(field.name)
    data_type = field.dataType
    if type(data_type) in SQL_TYPE_MAPPING:
        return column
    if isinstance(data_type, BinaryType):
        return F.hex(column)
    if isinstance(data_type, ArrayType | MapType | StructType):
        return F.to_json(column)
    # Unlike `cast` outside ANSI mode, `try_cast` never formats decimals in scientific notation.
    return column.try_cast("string")


def _build_profile_exprs(schema: StructType) -> list[Column]:
    string_columns = text_columns(schema)
    profiles = []
    for ordinal, field in enumerate(schema, start=1):
        column = _quoted_column(field.name)
        n_chars = (
            F.length(column)
            if field.name in string_columns
            else F.lit(None).cast("int")
        )
        profiles.append(
            F.struct(
                F.lit(field.name.lower()).alias("column_name"),
                F.lit(ordinal).alias("ordinal"),
                F.lit(SQL_TYPE_MAPPING.get(type(field.dataType), TEXT_TYPE)).alias(
                    "target_type"
                ),
                F.count("*").alias("n_rows"),
                (F.count("*") - F.count(column)).alias("n_null"),
                F.max(n_chars).alias("max_len"),
                F.count_if(n_chars > MAX_CHARS).alias("n_too_long"),
            )
        )
    return profiles
