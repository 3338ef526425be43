import pytest
from pyspark.sql import functions as F

from postalmill.operators import joins
from postalmill.operators.compare import find_differing_keys, compute_fingerprint
from postalmill.operators.joins import salted_join
from postalmill.operators.precedence import fallback_merge
from tests.helpers import assert_same_rows, get_executed_plan, make_df

N_ROWS = 240_000
# Simulate a large cluster: no broadcast joins, and a hot key far exceeds a typical partition.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_skewed_inputs(spark, hot_key=0, duplicate_hot_rows=False):
    """Return a DataFrame with a third of its rows on one key, and a lookup aggregated by key."""
    is_hot = F.col("id") % 3 == 0
    df = spark.range(0, N_ROWS, 1, 16).select(
        F.when(is_hot, hot_key).otherwise(F.col("id") % 5000).alias("key"),
        F.when(is_hot & F.lit(duplicate_hot_rows), 0)
        .otherwise(F.xxhash64("id"))
        .alias("payload"),
    )
    return df, spark.range(10_000).groupBy((F.col("id") % 5000).alias("key")).count()


def largest_task_share(df):
    pruning_guard = F.max(F.struct("payload", "count"))
    tasks = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("n_rows"), pruning_guard)
        .collect()
    )
    assert sum(task.n_rows for task in tasks) == N_ROWS
    return max(task.n_rows for task in tasks) / N_ROWS


@pytest.mark.parametrize(
    ("adaptive", "hot_key", "copies"),
    [(True, 0, False), (True, 0, True), (False, None, True)],
)
def test_salted_join_distributes_hot_key_across_tasks(
    spark, settings, adaptive, hot_key, copies
):
    settings(CLUSTER_LIKE_SETTINGS | {"spark.sql.adaptive.enabled": adaptive})
    df, lookup_df = make_skewed_inputs(spark, hot_key, copies)
    assert largest_task_share(df.join(lookup_df, "key", "left")) > 1 / 3
    assert largest_task_share(salted_join(df, lookup_df, ["key"])) < 0.1


def test_salted_join_distributes_hot_key_from_single_input_partition(spark, settings):
    settings(CLUSTER_LIKE_SETTINGS)
    df, lookup_df = make_skewed_inputs(spark)
    assert largest_task_share(salted_join(df.coalesce(1), lookup_df, ["key"])) < 0.1


def test_aqe_splits_unsalted_skewed_key(spark, settings):
    settings(
        CLUSTER_LIKE_SETTINGS
        | {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    joined_df = joins.splittable_join(*make_skewed_inputs(spark), ["key"])
    assert largest_task_share(joined_df) < 0.1
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(F.max("payload"), F.max("count"))
    )


def test_small_lookup_is_broadcast_without_hot_key_detection(spark, monkeypatch):
    monkeypatch.delattr(joins.HotKeys, "n_salts")
    joined_df = salted_join(*make_skewed_inputs(spark), ["key"])
    assert "BroadcastHashJoin" in get_executed_plan(joined_df.agg(F.max("count")))


@pytest.mark.parametrize("salted", [False, True])
@pytest.mark.parametrize("nulls_equal", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_standard_join(spark, settings, salted, nulls_equal, how):
    df = make_df(
        spark, [(1, "a"), (1, "a"), (2, "b"), (None, "c")], "key int, ours string"
    )
    lookup_df = make_df(
        spark, [(1, "x"), (1, "y"), (3, "z"), (None, "n")], "key int, theirs string"
    )
    condition = (
        df.key.eqNullSafe(lookup_df.key) if nulls_equal else df.key == lookup_df.key
    )
    expected_df = df.join(lookup_df, condition, how).drop(lookup_df.key)
    hot_keys_df = df.select(
        "key", F.explode(F.sequence(F.lit(1), F.lit(2 * joins.MIN_HOT_ROWS)))
    )
    if salted:
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    options = dict(nulls_equal=nulls_equal, keys_like=hot_keys_df)
    result_df = salted_join(df.repartition(4), lookup_df, ["key"], how, **options)
    assert ("_salt" in get_executed_plan(result_df)) == salted
    assert_same_rows(result_df, expected_df)


def test_hot_key_detection_scales_with_partition_size_and_has_no_key_limit(
    spark, settings
):
    settings(CLUSTER_LIKE_SETTINGS | {"spark.sql.shuffle.partitions": "100"})
    df = spark.range(6_000_000).select(
        (F.col("id") % 200).alias("many"),
        F.least("id", F.lit(4_000_000)).alias("one"),
        "id",
    )
    hot_keys = joins.HotKeys(df, ["many"], ["one"], ["id"])
    assert df.limit(200).where(hot_keys.n_salts(["many"]) > 1).count() == 200
    salted_df = (
        df.select("one", hot_keys.n_salts(["one"]).alias("n")).where("n > 1").distinct()
    )
    assert_same_rows(salted_df, [(4_000_000, 100)])
    assert hot_keys.n_salts(["id"]) is None

    settings({"spark.sql.shuffle.partitions": "10"})
    assert joins.HotKeys(df, ["many"]).n_salts(["many"]) is None


def test_fan_out_join_distributes_skewed_lookup_key_across_tasks(spark, settings):
    settings(CLUSTER_LIKE_SETTINGS | {"spark.sql.adaptive.enabled": False})
    lookup_df, df = make_skewed_inputs(spark)
    assert largest_task_share(salted_join(df, lookup_df, ["key"])) > 1 / 3
    assert (
        largest_task_share(joins.fan_out_join(df, lookup_df, ["key"], ["payload"]))
        < 0.1
    )

    df = make_df(
        spark, [(0, 1), (0, 2), (1, 1), (-1, 1), (None, 1)], "key bigint, count int"
    )
    options = {"where": F.col("count") == 1}
    result_df = joins.fan_out_join(df, lookup_df, ["key"], ["payload"], **options)
    assert compute_fingerprint(result_df) == compute_fingerprint(
        salted_join(df, lookup_df, ["key"], **options)
    )


def test_temporary_columns_do_not_collide_with_input_columns(spark, settings):
    settings(CLUSTER_LIKE_SETTINGS)
    df, lookup_df = make_skewed_inputs(spark)
    extra_cols = {
        "_salt": F.lit("s"),
        "_lookup_key": F.create_map(F.lit(1), F.lit(2)),
        "a.b": F.lit(1),
    }
    joined_df = salted_join(df.withColumns(extra_cols), lookup_df, ["key"])
    assert joined_df.columns == ["key", "payload", *extra_cols, "count"]
    assert joined_df.where("_salt = 's' AND count = 2").count() == N_ROWS


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="int"):
        salted_join(
            make_df(spark, [], "key int"), make_df(spark, [], "key bigint"), ["key"]
        )


def test_fallback_merge_adds_only_keys_missing_from_primary(spark):
    primary_df, fallback_a_df, fallback_b_df = (
        make_df(spark, [(key, name) for key in keys], "key int, source string")
        for name, keys in (("p", [1, 1, None]), ("a", [1, 2, 2, None]), ("b", [2, 3]))
    )
    merged_df = fallback_merge(primary_df, [fallback_a_df, fallback_b_df], "key")
    assert_same_rows(merged_df, [(1, "p"), (None, "p"), (2, "a"), (2, "b"), (3, "b")])
    assert_same_rows(fallback_merge(primary_df, [], "key"), [(1, "p"), (None, "p")])


def test_fingerprint_reflects_duplicates_and_null_positions_but_not_row_order(spark):
    def hash_rows(*rows):
        return compute_fingerprint(make_df(spark, rows, "a string, b string"))

    x, y = ("x", None), (None, "x")
    assert hash_rows(x, y) == hash_rows(y, x)
    assert (
        len(
            {hash_rows(x, y), hash_rows(x, x), hash_rows(y, y), hash_rows(x, ("", "x"))}
        )
        == 4
    )


def test_find_differing_keys(spark):
    schema = "key int, value string"
    old_df = make_df(
        spark, [(1, "a"), (1, "b"), (2, "a"), (2, "a"), (None, ""), (4, "a")], schema
    )
    new_df = make_df(
        spark, [(1, "b"), (1, "a"), (2, "a"), (None, None), (5, "a")], schema
    )
    diff_df = find_differing_keys(old_df, new_df, "key", ["key", "value"])
    assert_same_rows(diff_df, [(2, 2, 1), (None, 1, 1), (4, 1, 0), (5, 0, 1)])
