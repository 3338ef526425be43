"""Build the postal code dimension from streets and four fallback sources for codes with no street.

All five sources are first mapped to a common schema, whose rows are called entries. The whole
dimension then needs only three joins and one `distinct`, regardless of the number of sources.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postalmill.functions.delimited import QUOTE, remove_quotes, separators_to_commas
from postalmill.functions.text import ignoring_case, format_street
from postalmill.operators.choose import deduplicate_ignoring_case, nulls_last
from postalmill.operators.joins import HotKeys, fan_out_join, union_all
from postalmill.operators.precedence import find_uncovered_rows
from postalmill.schemas import (
    BOXES,
    DIMENSION_COLUMNS,
    DISTRICTS,
    LARGE_USERS,
    LOCALITIES,
    STREETS,
    UNITS,
)
from postalmill.sources.inputs import Sources

COUNTRY = "BRA"

# Lineage flag column for each contributing source, in order of precedence.
SOURCE_FLAG_COLUMNS = {
    STREETS: "from_street",
    LOCALITIES: "from_locality",
    BOXES: "from_box",
    LARGE_USERS: "from_large_user",
    UNITS: "from_unit",
}

# Maps a column name to the normalized expression used for string comparison.
Comparison = Callable[[str], Column]


def build_dimension(sources: Sources, states: Sequence[str] | None = None) -> DataFrame:
    """Build the dimension using exact string comparison, optionally filtered to `states`.

    Separators in the street name are replaced with commas after deduplication, so rows that differ
    only in those characters are both retained. Postal codes are not unique.
    """
    candidates = build_candidates(
        sources, where=None if states is None else is_in_states(states)
    )
    return sanitize_separators(candidates.select(*DIMENSION_COLUMNS).distinct())


def build_dimension_ignoring_case(sources: Sources) -> DataFrame:
    """Build the dimension, emulating a collation that ignores case and trailing spaces."""
    candidates = build_candidates(sources, ignoring_case)
    return sanitize_separators(deduplicate_ignoring_case(candidates, DIMENSION_COLUMNS))


def build_street_directory(sources: Sources) -> DataFrame:
    """Return distinct streets with their city and district names, without sanitizing the text."""
    df = with_names(street_entries(sources[STREETS]), sources)
    return df.select(*DIMENSION_COLUMNS).distinct()


def fallback_codes(sources: Sources) -> DataFrame:
    """Return each fallback source's distinct rows for codes absent from the street table."""
    entries = fallback_entries(sources).drop("record_nu")
    df = with_names(
        find_uncovered_rows(entries, sources[STREETS], "cep"),
        sources,
        keys_like=entries,
    )
    return df.select("source", *DIMENSION_COLUMNS).distinct()


def build_lineage(sources: Sources) -> DataFrame:
    """Return distinct dimension rows with per-source lineage flags and an occurrence count."""
    source_flags = (
        F.bool_or(F.col("source") == name).alias(flag)
        for name, flag in SOURCE_FLAG_COLUMNS.items()
    )
    df = sanitize_separators(
        build_candidates(sources).groupBy(*DIMENSION_COLUMNS).agg(*source_flags)
    )
    merged_flags = (
        F.bool_or(flag).alias(flag) for flag in SOURCE_FLAG_COLUMNS.values()
    )
    return df.groupBy(*DIMENSION_COLUMNS).agg(
        *merged_flags, F.count("*").alias("n_copies")
    )


def build_code_lookup(sources: Sources) -> DataFrame:
    """Build a lookup with one row per code, so joining on the code never fans out fact rows.

    The row comes from the highest-precedence source that has the code. Ties are broken by
    district, street, city name, city ID and state, with nulls last.
    """
    candidates = build_candidates(sources, where=F.col("cep").isNotNull())
    sort_key = F.struct(
        F.array_position(F.lit(list(SOURCE_FLAG_COLUMNS)), F.col("source")).alias(
            "precedence"
        ),
        *nulls_last("bairro", "rua", "cidade", "cod_cidade", "uf"),
        "pais",
        "source",
    )
    top_ranked = (
        candidates.select("source", *DIMENSION_COLUMNS)
        .distinct()
        .groupBy("cep")
        .agg(F.min(sort_key).alias("winner"), F.count("*").alias("n_candidates"))
        .select("cep", "winner.*", "n_candidates")
    )
    return sanitize_separators(top_ranked).select(
        *DIMENSION_COLUMNS, "source", "n_candidates"
    )


def build_candidates(
    sources: Sources, normalize: Comparison = F.col, where: Column | None = None
) -> DataFrame:
    """Return dimension rows with their `source`, before deduplication and separator replacement.

    `where` is a predicate on `cep` and `uf`, applied before the joins to allow predicate pushdown.
    """
    streets, fallbacks = (
        entries.drop("record_nu").withColumn("code", normalize("cep"))
        for entries in (street_entries(sources[STREETS]), fallback_entries(sources))
    )
    street_codes = streets.select("code")
    if where is not None:
        streets = streets.where(where)
        fallbacks = fallbacks.where(where)
    entries = streets.unionByName(
        find_uncovered_rows(fallbacks, street_codes, "code")
    ).drop("code")
    return with_names(entries, sources, normalize, keys_like=streets.union(fallbacks))


def street_entries(streets: DataFrame) -> DataFrame:
    """Map each street row to the common entry schema."""
    return _select_entries(
        streets, STREETS, bai_nu=F.col("bai_nu_ini"), rua=format_street()
    )


def fallback_entries(sources: Sources) -> DataFrame:
    """Map each fallback source row to the common entry schema, without filtering by code."""
    columns_by_source = {
        LOCALITIES: dict(own_name=F.col("loc_no")),
        BOXES: dict(rua=F.col("cpc_endereco")),
        LARGE_USERS: dict(bai_nu=F.col("bai_nu"), rua=F.col("gru_endereco")),
        UNITS: dict(bai_nu=F.col("bai_nu"), rua=F.col("uop_endereco")),
    }
    return union_all(
        _select_entries(sources[name], name, **cols)
        for name, cols in columns_by_source.items()
    )


def all_entries(sources: Sources) -> DataFrame:
    """Union the entries from all five contributing sources."""
    return street_entries(sources[STREETS]).unionByName(fallback_entries(sources))


def with_names(
    entries: DataFrame,
    sources: Sources,
    normalize: Comparison = F.col,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Look up city and district names, returning `source`, the dimension columns and `n_joined`.

    Streets join on ID and state, and get a null city ID if no city matches. Other entries join on
    ID alone and always retain their city ID. Localities use their own name and skip the lookups.

    Lookups are deduplicated before the join; `n_joined` is the row count the join would otherwise
    produce. If given, `keys_like` supplies entries that are cheaper to scan for hot key detection.
    """
    is_street = F.col("source") == STREETS
    city_nu = F.when(F.col("source") != LOCALITIES, F.col("loc_nu"))
    df = entries.drop("record_nu").withColumn("city_nu", city_nu)
    keys_df = df if keys_like is None else keys_like.withColumn("city_nu", city_nu)
    hot_keys = HotKeys(keys_df, ["city_nu"], ["bai_nu"])
    for entity, join_key, table, id_col, name_col in (
        ("city", "city_nu", LOCALITIES, "loc_nu", "loc_no"),
        ("district", "bai_nu", DISTRICTS, "bai_nu", "bai_no"),
    ):
        lookup = (
            sources[table]
            .groupBy(
                F.col(id_col).alias(join_key),
                normalize("ufe_sg").alias("state"),
                name_col,
            )
            .agg(F.count("*").alias(f"n_{entity}"))
        )
        state_matches = ~is_street | (normalize("uf") == F.col("state"))
        value_cols = [name_col, f"n_{entity}"]
        df = fan_out_join(
            df, lookup, [join_key], value_cols, where=state_matches, keys_like=hot_keys
        )
        df = df.drop("state")
    return df.select(
        "source",
        "cep",
        F.lit(COUNTRY).alias("pais"),
        "uf",
        F.when(~is_street | F.col("n_city").isNotNull(), F.col("loc_nu")).alias(
            "cod_cidade"
        ),
        F.coalesce("own_name", "loc_no").alias("cidade"),
        F.col("bai_no").alias("bairro"),
        "rua",
        (F.coalesce("n_city", F.lit(1)) * F.coalesce("n_district", F.lit(1))).alias(
            "n_joined"
        ),
    )


def is_in_states(states: Sequence[str]) -> Column:
    """Check whether `uf`, as it would be stored with its quotes removed, is one of `states`."""
    # The prefilter is redundant, but unlike the exact check it can be pushed into a Parquet scan.
    prefilter = F.col("uf").isin(list(states)) | F.col("uf").contains(QUOTE)
    return prefilter & remove_quotes("uf").isin(list(states))


def sanitize_separators(rows: DataFrame) -> DataFrame:
    """Replace separators in the street name with commas so it is safe for the delimited export."""
    return rows.withColumn("rua", separators_to_commas("rua"))


def _select_entries(
    rows: DataFrame,
    source: str,
    bai_nu: Column | None = None,
    own_name: Column | None = None,
    rua: Column | None = None,
) -> DataFrame:
    return rows.select(
        F.lit(source).alias("source"),
        rows[0].alias("record_nu"),
        "cep",
        F.col("ufe_sg").alias("uf"),
        "loc_nu",
        F.lit(bai_nu).cast("bigint").alias("bai_nu"),
        F.lit(own_name).cast("string").alias("own_name"),
        F.lit(rua).cast("string").alias("rua"),
    )
