"""Helpers for building test tables and comparing results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from postalmill.schemas import SCHEMAS, SOURCE_TABLES

# Dummy value used only in tests.
SALT = "public-test-salt"


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts. Dicts may omit null columns."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema):
    """Build a DataFrame. `schema` may be a StructType, a DDL string or a table name."""
    if isinstance(schema, str):
        schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_source_dfs(spark, **rows):
    """Build DataFrames for the six source tables, empty unless rows are given."""
    return {name: make_df(spark, rows.get(name, []), name) for name in SOURCE_TABLES}


def write_data_dir(path, **rows):
    """Write any postal tables missing from an input directory, empty unless rows are given."""
    path.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        if not (file := path / f"{name}.parquet").exists():
            pq.write_table(make_arrow_table(rows.get(name, []), schema), file)
    return str(path)


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')")
    return connection


def to_multiset(rows):
    """Convert a DataFrame or list of rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    missing = list(expected - actual)
    extra = list(actual - expected)
    assert not missing and not extra, f"missing {missing[:3]}, unexpected {extra[:3]}"


def assert_equals_sql(result_df, query, data_dir):
    """Assert that column names, types and rows match the result of a DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query).to_arrow_table()
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    )
    assert_same_rows(
        result_df, zip(*(column.to_pylist() for column in expected.columns))
    )


def get_executed_plan(rows):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark, action):
    """Run `action` and return the number of shuffle bytes written by its jobs."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before
