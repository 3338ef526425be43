"""Check that operations on groups split into slices match standard window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from postalmill.operators.ordering import OrderedGroups, get_top_ranked, with_rank
from postalmill.plans.changes import street_history
from postalmill.queries import sql
from postalmill.schemas import STREET_CHANGES
from postalmill.sources.inputs import read_table
from tests.helpers import assert_equals_sql, assert_same_rows, make_df, write_data_dir
from tests.odd_tables import generate_edge_case_rows


@pytest.fixture(autouse=True)
def small_slices(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame with two large groups (one with a null key) and many small ones.

    Values include nulls and frequent ties.
    """
    groups = ["hot"] * 200 + [None] * 100 + [f"small {i % 20}" for i in range(100)]
    values = [None, 0, 0, 0, 3, 5, 8]
    data = [(group, -i, values[i * i % 11 % 7]) for i, group in enumerate(groups)]
    return make_df(spark, data, "group string, place int, value int")


@pytest.mark.parametrize("max_whole_group", [10, 1000])
def test_lag_lead_and_running_total_match_window_functions(rows, max_whole_group):
    window = Window.partitionBy("group").orderBy("place")
    value = F.col("value")
    # The filter empties entire slices, so values carried between slices must skip them.
    condition = ~F.col("place").between(-150, -20)
    expected_df = (
        rows.withColumn("before", F.lag(value).over(window))
        .where(condition)
        .withColumn("after", F.lead(value).over(window))
        .withColumn("total", F.sum("place").over(window))
    )
    ordered_groups = (
        OrderedGroups.of(rows, ["group"], ["place"], max_whole_group)
        .with_previous("before", value)
        .where(condition)
        .with_next("after", value)
        .with_running_total("total", F.col("place"))
    )
    assert_same_rows(ordered_groups.result(), expected_df)


def test_skewed_groups_are_split_into_small_slices(rows):
    sliced_df = OrderedGroups.of(rows, ["group"], ["place"], max_whole_group=10).rows
    sizes_df = sliced_df.groupBy("group", sliced_df.columns[-1]).count()
    assert sizes_df.agg(F.max("count")).first()[0] <= 50


@pytest.mark.parametrize("max_whole_group", [1, 10, 1000])
def test_ranks_with_ties(rows, max_whole_group):
    expected_df = rows.withColumn(
        "rank", F.rank().over(Window.partitionBy("group").orderBy("value"))
    )
    assert_same_rows(
        with_rank(rows, "rank", ["group"], ["value"], max_whole_group), expected_df
    )


def test_get_top_ranked_keeps_all_ties(rows):
    ranked_df = rows.withColumn(
        "rank", F.rank().over(Window.partitionBy("group").orderBy("value"))
    )
    expected_df = ranked_df.where("rank = 1").drop("rank")
    assert_same_rows(get_top_ranked(rows, ["group"], ["value"]), expected_df)


def test_street_history_with_changes_spanning_multiple_slices(spark, tmp_path):
    changes = [
        row | {"log_nu": row["change_id"] % 2}
        for row in generate_edge_case_rows(2)[STREET_CHANGES]
    ]
    for row in changes:
        row.update(
            cep="01000001", tlo_tx="Rua", log_no=None if row["change_id"] % 7 else "A"
        )
    data_dir = write_data_dir(tmp_path, street_changes=changes)
    history_df = street_history(
        read_table(spark, data_dir, STREET_CHANGES), max_whole_group=5
    )
    assert_equals_sql(history_df, sql.load_statement("street_history"), data_dir)
