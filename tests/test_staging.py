from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from postalmill.plans import staging
from postalmill.sources.tables import Table
from tests.helpers import assert_same_rows, make_df


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_unsupported_types_are_converted_to_string(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    timestamp = datetime(2024, 1, 2, 3, 4, 5, 6)
    cases = [
        ("int", 1, 1),
        ("double", 0.5, 0.5),
        ("boolean", True, True),
        ("timestamp_ntz", timestamp, timestamp),
        ("bigint", -(2**63), "-9223372036854775808"),
        ("smallint", 7, "7"),
        ("decimal(20,10)", Decimal("0.00000001"), "0.0000000100"),
        ("date", date(2024, 1, 2), "2024-01-02"),
        ("binary", b"\xff\x00", "FF00"),
        ("array<int>", [1, None], "[1,null]"),
    ]
    dtypes, values, expected = zip(*cases)
    schema = ", ".join(f"`column {i}.x` {dtype}" for i, dtype in enumerate(dtypes))
    nulls = (None,) * len(cases)
    df = make_df(spark, [values, nulls], schema)
    conformed_df = staging.conform_types(df)
    assert conformed_df.columns == df.columns
    assert_same_rows(conformed_df, [expected, nulls])


def test_import_quarantines_rows_over_length_limit_and_reports_empty_tables(
    spark, folder
):
    at_limit, too_long = "🌼" * 255, "a" * 255 + " "
    tables = {
        "notes": make_df(
            spark,
            [(1, at_limit), (1, at_limit), (2, too_long), (None, "")],
            "id bigint, note string",
        ),
        "empty": make_df(spark, [], "flag boolean"),
    }
    for _ in range(2):
        report = staging.import_tables(
            tables,
            lambda name: Table(folder / name),
            lambda name: Table(folder / "refused" / name),
        )
        assert report == [("notes", 2, 4, 3, 1), ("empty", 1, 0, 0, 0)]
    assert_same_rows(
        Table(folder / "notes").read(), [("1", at_limit), ("1", at_limit), (None, "")]
    )
    assert_same_rows(Table(folder / "refused/notes").read(), [("2", too_long)])
    assert Table(folder / "empty").read().dtypes == [("flag", "boolean")]


def test_failed_import_preserves_existing_rows(spark, folder):
    table_factories = lambda name: Table(folder / name), lambda name: Table(
        folder / "refused"
    )
    staging.import_tables({"notes": spark.range(2)}, *table_factories)
    failing_df = spark.range(9).select(
        F.raise_error("source is gone").cast("string").alias("id")
    )
    with pytest.raises(PySparkException, match="source is gone"):
        staging.import_tables({"notes": failing_df}, *table_factories)
    assert_same_rows(Table(folder / "notes").read(), [("0",), ("1",)])


def test_append_preserves_existing_rows_and_validates_schema_first(spark, folder):
    target = Table(folder / "target")
    quarantine = Table(folder / "quarantine")
    target.replace(make_df(spark, [("old", 1)], "codigo string, number int"))
    staging.append_by_position(
        make_df(spark, [("new", 2)], "cep string, n int"), target, quarantine
    )
    with pytest.raises(ValueError, match="cannot go to"):
        staging.append_by_position(
            make_df(spark, [(3, "x")], "n int, c string"), target, quarantine
        )
    assert_same_rows(target.read().select("codigo"), [("old",), ("new",)])


def test_profiles_tables_without_rows_or_string_columns(spark):
    tables = {
        "t": make_df(spark, [], "ID bigint, Name string"),
        "u": make_df(spark, [(1,)], "n int"),
    }
    expected = [
        ("t", "id", 1, "NVARCHAR(255)", 0, 0, None, 0),
        ("t", "name", 2, "NVARCHAR(255)", 0, 0, None, 0),
        ("u", "n", 1, "INT", 1, 0, None, 0),
    ]
    assert_same_rows(staging.profile_schema(tables), expected)
    assert staging.find_length_violations(tables).isEmpty()
