"""Check that each estimate is within its stated error bound of the exact result."""

from bisect import bisect_left, bisect_right
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from postalmill.operators import bloom
from postalmill.plans import estimates
from postalmill.queries import estimates as queries
from postalmill.queries import sql
from postalmill.schemas import STREETS
from postalmill.sources.tables import Table
from tests.helpers import assert_same_rows, connect_duckdb, make_df, write_data_dir
from tests.odd_tables import generate_edge_case_rows


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, tmp_path):
    if request.param == "sample":
        return str(data_root / "sf0.01")
    return write_data_dir(tmp_path, **generate_edge_case_rows(3))


def query_duckdb(data_dir, statement):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).fetchall()


def test_distinct_counts(spark, data_dir):
    expected = query_duckdb(
        data_dir,
        """SELECT grouping(ufe_sg) = 1, ufe_sg, count(*), count(DISTINCT cep),
                  count(DISTINCT concat(tlo_tx, ' ', log_no))
           FROM log_logradouro GROUP BY ROLLUP (ufe_sg)""",
    )
    # The sketches are exact at these cardinalities.
    assert_same_rows(queries.approx_distinct_by_state(spark, data_dir), expected)


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    id_str = F.col("id").cast("string")
    streets_df = spark.range(100_000).select(F.lit("VZ"), id_str, F.lit("Rua"), id_str)
    streets_df = streets_df.toDF("ufe_sg", "cep", "tlo_tx", "log_no")
    baseline = estimates.estimate_distinct_by_state(streets_df).drop("n_rows").collect()
    result_df = estimates.estimate_distinct_by_state(
        streets_df.union(streets_df).repartition(5)
    ).drop("n_rows")
    assert_same_rows(result_df, baseline)
    assert all(
        row[2:] == pytest.approx((100_000, 100_000), rel=0.05) for row in baseline
    )


def test_empty_table_returns_grand_total_row(spark):
    totals_df = estimates.estimate_distinct_by_state(make_df(spark, [], STREETS))
    assert_same_rows(totals_df, [(True, None, 0, 0, 0)])


def test_length_quantiles(spark, data_dir):
    lengths_by_column = {
        (table, column): sorted(lengths)
        for table, column, lengths in query_duckdb(
            data_dir,
            f"""SELECT table_name, column_name, list(n_chars)
                FROM ({sql.load_statement("source_values")})
                WHERE n_chars IS NOT NULL GROUP BY ALL""",
        )
    }
    rows = queries.approx_length_quantiles(spark, data_dir).collect()
    expected_keys = [
        (*column, permille)
        for column in lengths_by_column
        for permille in (500, 900, 990, 999)
    ]
    assert_same_rows([row[:3] for row in rows], expected_keys)
    for table, column, permille, n_values, n_chars in rows:
        sorted_lengths = lengths_by_column[table, column]
        assert n_values == len(sorted_lengths)
        rank = n_values * permille / 1000
        assert (
            bisect_left(sorted_lengths, n_chars)
            < rank
            <= bisect_right(sorted_lengths, n_chars)
        )


def test_hot_keys(spark, data_dir):
    ((n_rows,),) = query_duckdb(data_dir, "SELECT count(*) FROM log_logradouro")
    exact_counts = {
        (column, value): count
        for column in ("loc_nu", "bai_nu_ini", "cep", "log_no")
        for value, count in query_duckdb(
            data_dir,
            f"SELECT {column}::VARCHAR, count({column}) FROM log_logradouro GROUP BY 1",
        )
    }
    approx_counts = {
        row[:2]: row.approx_rows
        for row in queries.approx_hot_keys(spark, data_dir).collect()
    }
    assert {key for key, count in exact_counts.items() if count > 0.01 * n_rows} <= set(
        approx_counts
    )
    for key, estimate in approx_counts.items():
        assert exact_counts[key] >= 0.005 * n_rows >= abs(estimate - exact_counts[key])


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    offset = F.col("id") % 10_000
    key = F.when(offset < 101, -1).when(offset < 150, -2).otherwise(F.col("id"))
    df = spark.range(0, 300_000, 1, 12).select(key.alias("key"))
    ((_, value, estimate),) = estimates.find_heavy_hitters(df, ["key"]).collect()
    assert (value, estimate) == ("-1", pytest.approx(3030, abs=300))


def test_code_coverage(spark, data_dir):
    expected = query_duckdb(
        data_dir,
        f"""SELECT cep, count(*), EXISTS (FROM log_logradouro s WHERE s.cep = p.cep)
            FROM ({sql.load_statement("fallback_places")}) p WHERE cep IS NOT NULL GROUP BY cep""",
    )
    rows = queries.approx_code_coverage(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in rows], [row[:2] for row in expected])
    covered = {code for code, _, is_covered in expected if is_covered}
    flagged = {row.cep for row in rows if row.maybe_covered}
    assert covered <= flagged
    assert len(flagged - covered) <= 0.02 * (len(rows) - len(covered)) + 5


@pytest.mark.parametrize("n_streets", [0, 1, 100, 1000, 400_000])
def test_stored_bloom_filter_size_and_false_positive_rate(spark, folder, n_streets):
    def make_codes_df(start, end):
        return spark.range(start, end).select(
            F.format_string("%08d", "id").alias("cep")
        )

    bloom_table = Table(folder)
    estimates.write_street_code_filter(make_codes_df(0, n_streets), bloom_table)
    files = [
        file
        for path in bloom_table.folders
        for file in Path(urlparse(path).path).iterdir()
    ]
    assert sum(file.stat().st_size for file in files) <= 2 * n_streets + 4096

    def count_hits(df):
        return (
            bloom.flag_possible_members(df, "cep", bloom_table.read(), "hit")
            .where("hit")
            .count()
        )

    assert count_hits(make_codes_df(0, n_streets)) == n_streets
    assert count_hits(make_codes_df(n_streets, n_streets + 20_000)) < 0.015 * 20_000
