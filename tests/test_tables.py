from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from postalmill.sources.batches import materialize, validate_rows
from postalmill.sources.folders import releasing_scratch, scratch_folder
from postalmill.sources.tables import IdempotencyKey, Table
from tests.helpers import assert_same_rows, make_df

TABLE_SCHEMA = "number int, name string"


@pytest.fixture
def table(spark, folder):
    table = Table(folder / "a table")
    table.replace(make_df(spark, [(1, "old")], TABLE_SCHEMA))
    return table


def test_replace_and_append_match_columns_by_position(spark, table):
    table.append(make_df(spark, [(2, "more")], "a int, b string"))
    assert_same_rows(table.read(), [(1, "old"), (2, "more")])
    table.replace(make_df(spark, [], "a int, b string"))
    assert table.read().columns == ["number", "name"] and table.read().isEmpty()


@pytest.mark.parametrize("columns", ["number int", "number bigint, name string"])
def test_rejects_schema_mismatch(spark, table, columns):
    with pytest.raises(ValueError, match="column"):
        table.replace(make_df(spark, [], columns))


def test_failed_write_preserves_existing_rows(spark, table):
    failing_col = F.when(F.col("id") < 90, "new").otherwise(
        F.raise_error("lost executor")
    )
    with pytest.raises(PySparkException, match="lost executor"):
        table.replace(
            spark.range(0, 100, 1, 4).select(F.col("id").cast("int"), failing_col)
        )
    assert_same_rows(table.read(), [(1, "old")])


def test_task_retries_do_not_double_count_rows(spark, table):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost executor")

    df = spark.range(0, 100_000, 1, 2).selectExpr("int(id) AS number", "'new' AS name")
    flaky_df = df.mapInArrow(fail_on_first_attempt, TABLE_SCHEMA)
    validation = validate_rows(flaky_df, F.col("number") % 10 == 0, table.new_folder())
    table.replace(validation.accepted)
    assert (
        validation.counts
        == (90_000, 10_000)
        == (table.read().count(), validation.rejected.count())
    )


def test_table_can_be_overwritten_from_itself_and_restored(table):
    original_df = table.read()
    original_folders = table.folders
    table.replace(original_df.withColumn("name", F.upper("name")))
    assert_same_rows(table.read(), [(1, "OLD")])
    assert_same_rows(original_df, [(1, "old")])
    assert table.unused_folders() == original_folders
    table.restore(1)
    assert_same_rows(table.read(), [(1, "old")])


def test_append_once_is_idempotent_after_overwrite(spark, table):
    df = make_df(spark, [(2, "new")], TABLE_SCHEMA)
    table.append_once(df, IdempotencyKey("feed", 0))
    table.replace(table.read())
    assert table.append_once(df, IdempotencyKey("feed", 0)) is None
    assert table.append_once(df, IdempotencyKey("feed", 1)).n_rows == 1
    assert table.read().count() == 3


def test_initial_source_files_are_never_modified(spark, folder, tmp_path):
    df = make_df(spark, [(1, "given")], TABLE_SCHEMA)
    source_path = str(tmp_path / "given")
    df.write.parquet(source_path)
    table = Table(folder / "copy").create(df.schema, source_path)
    table.replace(make_df(spark, [(2, "new")], TABLE_SCHEMA))
    assert_same_rows(spark.read.parquet(source_path), df)
    assert table.unused_folders() == []


def test_validated_rows_are_committed_without_rewrite(spark, table):
    df = make_df(spark, [(1, "good"), (-1, "bad"), (None, "unknown")], TABLE_SCHEMA)
    validation = validate_rows(df, F.col("number") < 0, table.new_folder())
    assert_same_rows(table.read(), [(1, "old")])
    table.replace(validation.accepted)
    assert table.folders == [validation.accepted.folder.path]
    assert validation.counts == (2, 1)
    assert_same_rows(table.read(), [(1, "good"), (None, "unknown")])
    assert_same_rows(validation.rejected, [(-1, "bad")])


def test_table_is_usable_after_oldest_version_file_is_deleted(spark, table, tmp_path):
    table.replace(make_df(spark, [(2, "new")], TABLE_SCHEMA))
    min((tmp_path / "a table/versions").glob("0*.json")).unlink()
    table.append(make_df(spark, [(3, "more")], TABLE_SCHEMA))
    assert_same_rows(table.read(), [(2, "new"), (3, "more")])


def test_merge_rewrites_only_files_with_matching_keys(spark, table):
    unaffected_files = set(table.read().inputFiles())
    table.append(
        make_df(
            spark, [(2, "a"), (2, "b"), (3, "c"), (None, "d")], TABLE_SCHEMA
        ).coalesce(1)
    )
    files_before = set(table.read().inputFiles())
    for _ in range(2):
        table.merge(
            make_df(spark, [(2,), (None,)], "number int"),
            make_df(spark, [(2, "z")], TABLE_SCHEMA),
        )
    assert_same_rows(table.read(), [(1, "old"), (2, "z"), (3, "c")])
    assert files_before & set(table.read().inputFiles()) == unaffected_files


def test_add_record_never_overwrites_existing_file(folder):
    folder.add_record("1.json", {"writer": "first"})
    with pytest.raises(FileExistsError):
        folder.add_record("1.json", {"writer": "second"})
    assert folder.read_record("1.json") == {"writer": "first"}


def test_reading_missing_table_fails(folder):
    with pytest.raises(FileNotFoundError):
        Table(folder / "missing").read()


def test_materialize_writes_to_checkpoint_dir(spark):
    batch = materialize(spark.range(3))
    assert batch.n_rows == 3
    assert batch.folder.path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_releasing_scratch_cleans_up_only_its_own_scope_even_on_error(spark):
    unscoped_batch = materialize(spark.range(1))
    with releasing_scratch(spark):
        outer_batch = materialize(spark.range(2))
        with pytest.raises(TimeoutError), releasing_scratch(spark):
            inner_batch = materialize(spark.range(3))
            raise TimeoutError
        resumed_batch = materialize(outer_batch.read())
        assert resumed_batch.n_rows == 2 and not inner_batch.folder.exists()
    assert not outer_batch.folder.exists() and not resumed_batch.folder.exists()
    assert materialize(unscoped_batch.read()).read().count() == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")
