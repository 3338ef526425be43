"""Street table cleanup: ranking, spelling standardization and deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postalmill.functions.text import search_form, format_street
from postalmill.operators.choose import deduplicate_ignoring_case
from postalmill.operators.edit_distance import edit_distance_join
from postalmill.operators.graph import connected_components
from postalmill.operators.joins import fan_out_join, salted_join
from postalmill.operators.ordering import get_top_ranked, with_rank
from postalmill.sources.batches import materialize

# For shorter names, as for names with digits, one edit is more likely a different street than a typo.
MIN_FUZZY_MATCH_CHARS = 8


def distinct_ignoring_case(streets: DataFrame) -> DataFrame:
    """Deduplicate streets ignoring case and trailing spaces, adding row and spelling counts."""
    columns = ["cep", "ufe_sg", "tlo_tx", "log_no"]
    agg_exprs = F.sum("count").alias("n_rows"), F.count("*").alias("n_spellings")
    return deduplicate_ignoring_case(
        streets.groupBy(*columns).count(), columns, *agg_exprs
    )


def rank_by_name(streets: DataFrame) -> DataFrame:
    """Rank streets by name within each state and locality, as `name_rank`."""
    names = streets.select("log_nu", "ufe_sg", "loc_nu", "log_no")
    return with_rank(names, "name_rank", ["ufe_sg", "loc_nu"], ["log_no"])


def keep_first_district(streets: DataFrame, districts: DataFrame) -> DataFrame:
    """For each street, keep only the rows whose district name sorts first."""
    join_key = ["bai_nu_ini", "ufe_sg"]
    district_names = (
        districts.select("bai_nu", "ufe_sg", "bai_no")
        .toDF(*join_key, "bairro")
        .distinct()
    )
    street_key = ["cep", "ufe_sg", "loc_nu", "rua"]
    formatted = streets.withColumn("rua", format_street()).select(
        "log_nu", *street_key, "bai_nu_ini"
    )
    joined = fan_out_join(formatted, district_names, join_key, ["bairro"]).drop(
        "bai_nu_ini"
    )
    return get_top_ranked(materialize(joined.distinct()).read(), street_key, ["bairro"])


def cluster_spellings(streets: DataFrame) -> DataFrame:
    """Return each street spelling per district with its canonical spelling and cluster size.

    Clusters are connected components of spellings linked by an edit distance of 1. The canonical
    spelling (`standard`) is the most frequent one, with ties broken by ascending sort order.
    """
    key = ["bai_nu_ini", "spelling"]
    normalized = streets.select(
        "bai_nu_ini", search_form("log_no").alias("spelling")
    ).dropna()
    spellings = materialize(
        normalized.groupBy(*key).agg(F.count("*").alias("n_rows"))
    ).read()
    members = connected_components(_build_typo_edges(spellings)).select(
        "node.*", "component"
    )
    members = materialize(members).read()
    clusters = members.groupBy("component").agg(
        F.min(F.struct(-F.col("n_rows"), "spelling"))["spelling"].alias("standard"),
        F.count("*").alias("n_spellings"),
    )
    clustered = salted_join(members, clusters, ["component"], "inner").drop("n_rows")
    return spellings.join(clustered, key, "left").select(
        *key,
        F.coalesce("standard", "spelling").alias("standard"),
        F.coalesce("n_spellings", F.lit(1)).alias("n_spellings"),
    )


def _build_typo_edges(spellings: DataFrame) -> DataFrame:
    spelling = F.col("spelling")
    is_long_enough = F.length(spelling) >= MIN_FUZZY_MATCH_CHARS
    eligible = spellings.where(is_long_enough & ~spelling.rlike("[0-9]"))
    candidates = eligible.toDF("bai_nu_ini", "other", "n_other_rows")
    pairs = edit_distance_join(
        eligible, candidates, ["bai_nu_ini"], ("spelling", "other"), 1
    )
    return pairs.where(spelling < F.col("other")).select(
        F.struct("bai_nu_ini", "spelling", "n_rows").alias("a"),
        F.struct(
            "bai_nu_ini",
            F.col("other").alias("spelling"),
            F.col("n_other_rows").alias("n_rows"),
        ).alias("b"),
    )
