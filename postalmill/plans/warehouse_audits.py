"""Data quality reports for the warehouse table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postalmill.functions.codes import is_valid_code, sector
from postalmill.functions.text import is_blank, empty_to_null
from postalmill.functions.tokens import is_token
from postalmill.operators.containment import count_supersets
from postalmill.operators.joins import matched
from postalmill.sources.batches import materialize
from postalmill.sources.inputs import create_literal_df


def find_ambiguous_codes(warehouse: DataFrame) -> DataFrame:
    """Find duplicate postal codes, which cause join fan-out, and the level where they conflict."""
    levels = (
        ("state", "uf", "n_states"),
        ("city", "cod_cidade", "n_cities"),
        ("district", "bairro", "n_districts"),
        ("street", "rua", "n_streets"),
    )
    distinct_counts = (
        F.count_distinct(column).alias(alias) for _, column, alias in levels
    )
    conflicts = (F.when(F.col(alias) > 1, level) for level, _, alias in levels)
    addresses = warehouse.select("codigo", *(column for _, column, _ in levels)).dropna(
        subset="codigo"
    )
    # The distinct aggregations expand each row once per level, so filter out unique codes first.
    duplicates = addresses.groupBy("codigo").count().where(F.col("count") > 1)
    return (
        matched(addresses, duplicates, ["codigo"])
        .groupBy("codigo")
        .agg(F.count("*").alias("n_rows"), *distinct_counts)
        .withColumn("conflict", F.coalesce(*conflicts, F.lit("none")))
    )


def check_token_consistency(warehouse: DataFrame) -> DataFrame:
    """Report malformed tokens and violations of the one-to-one street-to-token mapping.

    The salt is not required.
    """
    pairs = warehouse.groupBy(
        empty_to_null("rua").alias("street"), empty_to_null("rua_hash").alias("token")
    ).count()
    both_directions = F.stack(
        F.lit(2), F.lit(True), "street", "token", F.lit(False), "token", "street"
    )
    mapping_stats = (
        pairs.select(both_directions.alias("is_street", "subject", "partner"), "count")
        .where(F.col("subject").isNotNull())
        .groupBy("is_street", "subject")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(F.col("partner").isNull(), F.col("count"))).alias("n_alone"),
            F.when(F.count("partner") > 1, F.count("partner")).alias("n_partners"),
        )
    )
    is_street = F.col("is_street")
    checks = [
        F.when(is_street, F.col("n_alone")).alias("no_token"),
        F.when(is_street, F.col("n_partners")).alias("many_tokens"),
        F.when(~is_street, F.col("n_alone")).alias("no_street"),
        F.when(~is_street, F.col("n_partners")).alias("many_streets"),
        F.when(~is_street & ~is_token("subject"), F.col("n_rows")).alias("malformed"),
    ]
    violations = mapping_stats.unpivot("subject", checks, "problem", "n").where(
        F.col("n").isNotNull()
    )
    return violations.select("problem", "subject", "n")


def measure_token_exposure(warehouse: DataFrame) -> DataFrame:
    """For each token, count the streets in the public directory that have all of its postal codes.

    If there is only one, sharing the token with its codes re-identifies the street without the salt.
    """
    token_codes, street_codes = (
        warehouse.select(empty_to_null(name), empty_to_null("codigo"))
        .toDF("owner", "element")
        .dropna()
        for name in ("rua_hash", "rua")
    )
    counts = count_supersets(token_codes, street_codes).toDF(
        "rua_hash", "n_codes", "n_candidates"
    )
    return counts.withColumn("is_exposed", F.col("n_candidates") == 1)


def compute_coverage_by_area(warehouse: DataFrame) -> DataFrame:
    """Compute completeness metrics per city, per state and overall."""
    blank_metrics = {
        "n_no_city": "cidade",
        "n_no_district": "bairro",
        "n_no_street": "rua",
    }
    row_metrics = warehouse.select(
        F.inline(_area_grouping_keys()),
        "codigo",
        F.lit(1).alias("n_rows"),
        *(
            is_blank(column).cast("int").alias(metric)
            for metric, column in blank_metrics.items()
        ),
    )
    # Unlike a rollup, this produces the grand total row even for an empty table.
    grand_total = create_literal_df(warehouse.sparkSession, [("all",)], "level string")
    grouped = row_metrics.unionByName(grand_total, allowMissingColumns=True).groupBy(
        "level", "uf", "cod_cidade"
    )
    return grouped.agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct("codigo").alias("n_codes"),
        *(F.sum(metric).alias(metric) for metric in blank_metrics),
    ).fillna(0, ["n_rows", *blank_metrics])


def build_city_code_ranges(warehouse: DataFrame) -> DataFrame:
    """Collapse sorted valid postal codes into maximal single-city ranges (gaps and islands).

    Each code is assigned to its smallest city ID. To avoid a single-partition sort, runs are
    computed per sector, and those at sector boundaries are merged afterwards.
    """
    code_cities = (
        warehouse.where(is_valid_code("codigo") & F.col("cod_cidade").isNotNull())
        .groupBy("codigo")
        .agg(F.min("cod_cidade").alias("cod_cidade"))
        .withColumn("sector", sector("codigo"))
    )
    runs = materialize(_find_runs_within_sectors(code_cities)).read()
    is_boundary_run = F.col("opens_sector") | F.col("closes_sector")
    merged = _merge_runs_across_sectors(runs.where(is_boundary_run))
    return runs.where(~is_boundary_run).select(*merged.columns).unionByName(merged)


def _area_grouping_keys() -> Column:
    def grouping_key(
        level: str, uf: Column | None = None, city: Column | None = None
    ) -> Column:
        return F.struct(
            F.lit(level).alias("level"),
            F.lit(uf).alias("uf"),
            F.lit(city).alias("cod_cidade"),
        )

    uf = F.col("uf")
    return F.array(
        grouping_key("city", uf, F.col("cod_cidade")),
        grouping_key("state", uf),
        grouping_key("all"),
    )


def _find_runs_within_sectors(code_cities: DataFrame) -> DataFrame:
    window = Window.partitionBy("sector").orderBy("codigo")
    with_neighbours = code_cities.withColumns(
        {
            "before": F.lag("cod_cidade").over(window),
            "after": F.lead("cod_cidade").over(window),
        }
    )
    run_id = F.count_if(~F.col("cod_cidade").eqNullSafe(F.col("before"))).over(window)
    return (
        with_neighbours.withColumn("run", run_id)
        .groupBy("sector", "run", "cod_cidade")
        .agg(
            F.min("codigo").alias("first_code"),
            F.max("codigo").alias("last_code"),
            F.count("*").alias("n_codes"),
            F.bool_or(F.col("before").isNull()).alias("opens_sector"),
            F.bool_or(F.col("after").isNull()).alias("closes_sector"),
        )
    )


def _merge_runs_across_sectors(boundary_runs: DataFrame) -> DataFrame:
    """Merge adjacent runs of the same city across sector boundaries.

    The input is bounded regardless of table size: at most 1,000 sectors with two runs each.
    """
    sectors = boundary_runs.where("opens_sector").select("sector")
    sector_ids = sorted(row.sector for row in sectors.collect())
    sector_index = F.find_in_set(
        F.col("sector").cast("string"), F.lit(",".join(map(str, sector_ids)))
    )
    window = Window.partitionBy("cod_cidade").orderBy("first_code")
    extends_previous = (
        F.col("opens_sector")
        & F.lag("closes_sector", default=False).over(window)
        & (F.lag(sector_index).over(window) == sector_index - 1)
    )
    return (
        boundary_runs.withColumn("starts", ~extends_previous)
        .withColumn("range", F.count_if("starts").over(window))
        .groupBy("cod_cidade", "range")
        .agg(
            F.min("first_code").alias("first_code"),
            F.max("last_code").alias("last_code"),
            F.sum("n_codes").alias("n_codes"),
        )
        .select("first_code", "last_code", "cod_cidade", "n_codes")
    )
