"""Low-cost estimates for sizing a refresh. Tasks shuffle compact summaries instead of raw rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postalmill.functions.text import search_form, format_street
from postalmill.operators import bloom
from postalmill.operators.joins import union_all
from postalmill.operators.minhash import similarity_join
from postalmill.plans.dimension import fallback_entries
from postalmill.plans.staging import explode_text_lengths
from postalmill.sources.inputs import Sources, create_literal_df
from postalmill.sources.tables import TargetTable

# Merge sketches in two stages so that no single task receives one from every input split.
N_MERGE_GROUPS = 256
# A theta sketch of 2^14 hashes is exact up to that count, then has a standard error of 0.8%.
THETA_BITS = 14
# A frequent-items sketch of this size has a count error below 0.1% of the total rows.
MAX_ITEMS_TRACKED = 4096


def estimate_distinct_by_state(streets: DataFrame) -> DataFrame:
    """Count rows and estimate distinct codes and street names, per state and overall.

    A theta sketch retains the smallest hashes, so row order and duplicates do not affect it.
    """
    # Hash the values first: sketches ignore empty strings, which must be counted here.
    sketch_inputs = {
        "approx_codes": F.when(F.col("cep").isNotNull(), F.xxhash64("cep")),
        "approx_streets": F.xxhash64(format_street()),
    }
    partial_sketches = (
        streets.withColumn("part", _merge_group())
        .groupBy("ufe_sg", "part")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.theta_sketch_agg(expr, THETA_BITS).alias(name)
                for name, expr in sketch_inputs.items()
            ),
        )
    )
    merge_aggs = [F.sum("n_rows").alias("n_rows")]
    merge_aggs += [
        F.theta_union_agg(name, THETA_BITS).alias(name) for name in sketch_inputs
    ]
    rollup_levels = F.explode(F.array(F.lit(False), F.lit(True)))
    state_sketches = (
        partial_sketches.groupBy("ufe_sg")
        .agg(*merge_aggs)
        .withColumn("is_total", rollup_levels)
    )
    empty_total = create_literal_df(
        streets.sparkSession, [(True, 0)], "is_total boolean, n_rows bigint"
    )
    return (
        state_sketches.unionByName(empty_total, allowMissingColumns=True)
        .groupBy(
            "is_total", F.when(~F.col("is_total"), F.col("ufe_sg")).alias("ufe_sg")
        )
        .agg(*merge_aggs)
        .withColumns({name: F.theta_sketch_estimate(name) for name in sketch_inputs})
    )


def length_quantiles(
    tables: Sources, permilles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Compute length quantiles for every string column, to help choose column widths.

    There are few distinct lengths, so a histogram is both exact and smaller than a sketch.
    """
    group_cols = ["table_name", "column_name"]
    lengths = union_all(
        df.select(F.lit(name).alias("table_name"), explode_text_lengths(df))
        for name, df in tables.items()
    )
    window = Window.partitionBy(*group_cols)
    histogram = (
        lengths.where(F.col("n_chars").isNotNull())
        .groupBy(*group_cols, "n_chars")
        .count()
        .withColumn("n_values", F.sum("count").over(window))
        .withColumn("n_up_to", F.sum("count").over(window.orderBy("n_chars")))
        .withColumn("permille", F.explode(F.lit(list(permilles))))
    )
    scaled_rank = F.col("n_values") * F.col("permille")
    running_count = F.col("n_up_to")
    contains_rank = ((running_count - F.col("count")) * 1000 < scaled_rank) & (
        scaled_rank <= running_count * 1000
    )
    return histogram.where(contains_rank).select(
        *group_cols, "permille", "n_values", "n_chars"
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Find each column's frequent values: all with frequency above `support`, none below half."""
    if support < 0.004:
        raise ValueError("the sketch is too coarse for shares below 0.4%")
    cutoff = 0.75 * support
    string_cols = [F.col(name).cast("string").alias(name) for name in columns]
    unpivoted = df.select(_merge_group().alias("part"), *string_cols).unpivot(
        "part", list(columns), "column_name", "value"
    )
    sketch_size = F.lit(MAX_ITEMS_TRACKED)
    partial_sketches = unpivoted.groupBy("column_name", "part").agg(
        F.call_function("approx_top_k_accumulate", "value", sketch_size).alias(
            "sketch"
        ),
        F.count("*").alias("n_rows"),
    )
    merged = partial_sketches.groupBy("column_name").agg(
        F.call_function("approx_top_k_combine", "sketch", sketch_size).alias("sketch"),
        F.sum("n_rows").alias("n_rows"),
    )
    frequent_items = F.inline(
        F.call_function("approx_top_k_estimate", "sketch", sketch_size)
    )
    return (
        merged.select(
            "column_name", frequent_items.alias("key_value", "approx_rows"), "n_rows"
        )
        .where(
            F.col("key_value").isNotNull()
            & (F.col("approx_rows") > F.col("n_rows") * cutoff)
        )
        .drop("n_rows")
    )


def write_street_code_filter(streets: DataFrame, target: TargetTable) -> None:
    """Write a Bloom filter of street postal codes, using under two bytes per street row."""
    target.replace(bloom.build_bloom_filter(streets, "cep", streets.count()))


def screen_fallback_codes(sources: Sources, bloom_filter: DataFrame) -> DataFrame:
    """Flag each fallback code with `maybe_covered`. False guarantees that no street has it."""
    entries = fallback_entries(sources).where(F.col("cep").isNotNull())
    code_counts = entries.groupBy("cep").agg(F.count("*").alias("n_rows"))
    return bloom.flag_possible_members(
        code_counts, "cep", bloom_filter, "maybe_covered"
    )


def find_similar_addresses(
    users: DataFrame, units: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Match large user and unit addresses within the same locality by trigram similarity."""
    return similarity_join(
        users.select("loc_nu", search_form("gru_endereco").alias("user_address")),
        units.select("loc_nu", search_form("uop_endereco").alias("unit_address")),
        ["loc_nu"],
        ("user_address", "unit_address"),
        threshold,
    )


def _merge_group() -> Column:
    return F.spark_partition_id() % N_MERGE_GROUPS
