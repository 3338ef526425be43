"""Pseudonymization jobs: tokenize tables for sharing, maintain a token lookup, rotate the salt."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postalmill.functions.delimited import separators_to_commas
from postalmill.functions.text import format_street
from postalmill.functions.tokens import derive_token
from postalmill.schemas import WAREHOUSE_COLUMNS
from postalmill.session import run_concurrently
from postalmill.sources.batches import materialize, write_batch
from postalmill.sources.tables import Table, TargetTable


def typed_street_token(salt: str) -> Column:
    """Tokenize the user-entered street `rua`, applying the same cleaning as the dimension."""
    return derive_token(separators_to_commas("rua"), salt).alias("rua_hash")


def pseudonymize(
    df: DataFrame, column_mapping: Mapping[str, str], salt: str
) -> DataFrame:
    """Tokenize each string column in `column_mapping` and rename it to its mapped name."""
    if missing := set(column_mapping) - set(df.columns):
        raise ValueError(f"no such columns to pseudonymize: {sorted(missing)}")
    tokens = {name: derive_token(name, salt) for name in column_mapping}
    return df.withColumns(tokens).withColumnsRenamed(dict(column_mapping))


def extend_lookup(
    streets: DataFrame, salt: str, lookup: Table, **extra_columns: Column
) -> int:
    """Append new street names and their tokens to the lookup, and return the number added.

    `extra_columns` are added to the new rows, for example to record their source or load time.
    """
    street_names = streets.select(
        separators_to_commas(format_street()).alias("rua")
    ).distinct()
    if lookup.version:
        # The join key is unique on both sides, so a plain join has no skew.
        street_names = street_names.join(lookup.read(), "rua", "anti")
    return lookup.append(
        street_names.withColumns(
            {"rua_hash": derive_token("rua", salt), **extra_columns}
        )
    ).n_rows


def rotate_salt(
    warehouse: TargetTable, new_salt: str, crosswalk: TargetTable
) -> DataFrame:
    """Re-tokenize every street in the warehouse with a new salt. The old salt is not needed.

    The old-to-new token crosswalk is written before the warehouse is overwritten. Returns the
    updated rows with their `old_hash`.
    """
    tokens = {"old_hash": F.col("rua_hash"), "rua_hash": derive_token("rua", new_salt)}
    rotated = materialize(warehouse.read().withColumns(tokens)).read()
    output_df = rotated.select(*WAREHOUSE_COLUMNS)
    batch, _ = run_concurrently(
        rotated.sparkSession,
        lambda: write_batch(output_df, warehouse.new_folder(), layout=warehouse.layout),
        lambda: crosswalk.replace(rotated.select("old_hash", "rua_hash").distinct()),
    )
    warehouse.replace(batch)
    return rotated
