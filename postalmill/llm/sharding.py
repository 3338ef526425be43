"""Sharding that preserves the corpus's source mixture, using proportional stratified interleaving.

Each source's rows are ordered by a seeded hash, and row r of n gets the fractional rank
(r + u) / n. Sorting by that rank interleaves the sources evenly, and the result is split into
equal ranges. Shard row counts differ by at most one, and any contiguous range of slots follows the
mixture. A per-source offset u between 0 and 1 keeps single-row sources from all landing midway.

Both sorts are range-partitioned, so neither a source nor a shard has to fit in one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postalmill.llm.totals import with_exclusive_prefix_sum
from postalmill.operators.joins import (
    hashable_columns,
    get_shuffle_partitions,
    splittable_join,
    salted_join,
)
from postalmill.sources.batches import materialize

# Maximum number of hash ranges that `write_shards` broadcasts. A source has up to two per task.
MAX_STRETCHES = 250_000


def assign_shards(
    rows: DataFrame,
    n_shards: int,
    *,
    key: str = "doc_id",
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based `shard` and `slot`, the row's gapless zero-based position in its shard.

    Null sources and keys are treated as ordinary values. Every row gets its own slot, including
    exact duplicates. The result is independent of row order and partitioning. The sorts shuffle
    all columns, so use `write_shards` for wide rows.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    rows = rows.drop("shard", "slot")
    batch = materialize(
        rows.select(
            F.struct("*").alias("row"),
            F.col(source).alias("source"),
            _seeded_hash(key, seed).alias("draw"),
            F.xxhash64(*hashable_columns(rows)).alias("content"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    hashed = batch.read()
    one = F.lit(1)
    sort_columns = ["draw", "content", "serial"]
    ranked = with_exclusive_prefix_sum(
        hashed, "rank", one, sort_columns, group=["source"]
    )
    counts = materialize(hashed.groupBy("source").count()).read()
    offset = F.xxhash64(F.lit(seed), "source") / 2.0**64 + 0.5
    normalized = salted_join(
        ranked, counts, ["source"], nulls_equal=True, keys_like=hashed
    ).select(
        "row",
        "source",
        "draw",
        ((F.col("rank") + offset) / F.col("count")).alias("fraction"),
    )
    indexed = with_exclusive_prefix_sum(
        normalized, "place", one, ["fraction", "draw", "source"]
    )
    scaled_index = f"place * {n_shards}"
    n_rows = max(batch.n_rows, 1)
    return indexed.select(
        "row.*",
        F.expr(f"int({scaled_index} div {n_rows})").alias("shard"),
        F.expr(f"{scaled_index} % {n_rows} div {n_shards}").alias("slot"),
    )


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    *,
    key: str = "doc_id",
    source: str = "source",
    seed: int = 0,
) -> None:
    """Write Parquet to a new directory, partitioned by shard, with file names in slot order.

    Only keys and hashes go through the sorts. Full rows are shuffled once, directly to their writer
    task, where they are matched to slots. Rows outside the largest `MAX_STRETCHES` hash ranges need
    an extra shuffle to look up their task. Every row gets its own slot, including exact duplicates.
    """
    docs = docs.drop("shard", "slot")
    rows = docs.select(
        F.col(key).alias("key"),
        F.col(source).alias("source"),
        F.xxhash64(*hashable_columns(docs)).alias("content"),
        F.struct("*").alias("row"),
    )
    slots = materialize(assign_shards(rows.drop("row"), n_shards, key="key", seed=seed))
    n_slots = slots.n_rows // n_shards + 1
    n_tasks = get_shuffle_partitions(docs)
    task = F.expr(
        f"int((bigint(shard) * {n_slots} + slot) * {n_tasks} div {n_shards * n_slots})"
    )
    plan = slots.read().withColumn("task", task)
    key_hash = _seeded_hash("key", seed)
    bucket = F.floor(key_hash / 2.0**64 * n_tasks)
    writer_ranges = F.broadcast(
        materialize(_compute_writer_ranges(plan, key_hash, bucket)).read()
    )

    def join_ranges(df: DataFrame, how: str) -> DataFrame:
        df = df.withColumn("cell", bucket)
        in_range = key_hash.between(F.col("first"), F.col("last"))
        join_keys = ["source", "cell"]
        joined = splittable_join(
            df, writer_ranges, join_keys, how, nulls_equal=True, where=in_range
        )
        return joined.drop("cell", "first", "last")

    direct = join_ranges(rows, "inner").withColumnRenamed("writer", "task")
    fallback = _union_rows_and_slots(
        join_ranges(rows, "anti"), join_ranges(plan, "anti")
    )
    fallback = _match_rows_to_slots(fallback.repartition("content"), "content").select(
        *rows.columns, "place.task"
    )
    routed = _union_rows_and_slots(direct.unionByName(fallback), plan).repartitionById(
        n_tasks, "task"
    )
    sharded = _match_rows_to_slots(routed, "task", "content").select(
        "row.*", "place.shard", "place.slot"
    )
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _seeded_hash(key: str, seed: int) -> Column:
    return F.xxhash64(key, F.lit(seed))


def _compute_writer_ranges(
    slots: DataFrame, key_hash: Column, bucket: Column
) -> DataFrame:
    """Return the largest per-source hash ranges (`first` to `last`) that map to one `writer` task.

    Within a source, position increases with the key hash, so no range contains another task's rows.
    Hashes whose rows span several tasks are excluded. Ranges are split at bucket boundaries so that
    the bucket (`cell`) can serve as a join key.
    """
    hashes = slots.groupBy("source", bucket.alias("cell"), key_hash.alias("draw")).agg(
        F.min("task").alias("writer"),
        F.max("task").alias("task"),
        F.count("*").alias("n_rows"),
    )
    ranges = hashes.where("writer = task").groupBy("source", "cell", "writer")
    ranges = ranges.agg(
        F.min("draw").alias("first"),
        F.max("draw").alias("last"),
        F.sum("n_rows").alias("n_rows"),
    )
    return ranges.orderBy(F.desc("n_rows")).limit(MAX_STRETCHES).drop("n_rows")


def _union_rows_and_slots(rows: DataFrame, slots: DataFrame) -> DataFrame:
    slots = slots.withColumn("place", F.struct("shard", "slot", "task")).drop(
        "shard", "slot"
    )
    return rows.unionByName(slots, allowMissingColumns=True)


def _match_rows_to_slots(rows_and_slots: DataFrame, *group: str) -> DataFrame:
    """Pair the n-th row of each group with its n-th slot. A join would fan out on duplicates."""
    window = Window.partitionBy(*group, F.isnull("row")).orderBy(
        "key", "source", "place"
    )
    slot = F.first("place", ignorenulls=True).over(Window.partitionBy(*group, "copy"))
    paired = rows_and_slots.withColumn("copy", F.row_number().over(window)).withColumn(
        "place", slot
    )
    return paired.where(F.col("row").isNotNull())
