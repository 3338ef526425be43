"""Source data quality reports that explain dropped rows, join fan-out and export rejections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postalmill.functions.codes import code_class, digits
from postalmill.functions.delimited import (
    has_separator_or_line_break,
    remove_quotes,
    separators_to_commas,
)
from postalmill.operators.joins import flag_matches, matched, salted_join, union_all
from postalmill.plans import dimension
from postalmill.schemas import (
    BOXES,
    DIMENSION_COLUMNS,
    DISTRICTS,
    LARGE_USERS,
    LOCALITIES,
    STREETS,
    UNITS,
    text_columns,
)
from postalmill.sources.batches import materialize
from postalmill.sources.inputs import Sources, create_literal_df

# The ID and name columns of the two lookup tables.
LOOKUPS = {LOCALITIES: ("loc_nu", "loc_no"), DISTRICTS: ("bai_nu", "bai_no")}

# Each table's foreign key columns, mapped to the lookup tables they reference.
FOREIGN_KEYS = {
    STREETS: {"loc_nu": LOCALITIES, "bai_nu_ini": DISTRICTS},
    DISTRICTS: {"loc_nu": LOCALITIES},
    BOXES: {"loc_nu": LOCALITIES},
    LARGE_USERS: {"loc_nu": LOCALITIES, "bai_nu": DISTRICTS},
    UNITS: {"loc_nu": LOCALITIES, "bai_nu": DISTRICTS},
}


def reconcile_row_counts(sources: Sources) -> DataFrame:
    """Reconcile row counts per source through filtering, street precedence, joins and deduplication."""
    streets = sources[STREETS]
    flagged = flag_matches(
        dimension.fallback_entries(sources), streets, ["cep"], "is_covered"
    )
    fallbacks = materialize(flagged).read()
    has_no_code = F.col("cep").isNull()
    is_covered = F.col("is_covered")
    eligible_fallbacks = fallbacks.where(~has_no_code & ~is_covered).drop("is_covered")
    deduplicated = (
        dimension.with_names(
            dimension.street_entries(streets).union(eligible_fallbacks), sources
        )
        .groupBy("source", *DIMENSION_COLUMNS)
        .agg(F.sum("n_joined").alias("n_joined"))
    )
    source_names = [(name,) for name in dimension.SOURCE_FLAG_COLUMNS]
    metrics = ("n_read", "n_no_code", "n_covered", "n_kept", "n_joined", "n_distinct")

    def sum_by_source(df: DataFrame, **exprs: Column | int) -> DataFrame:
        sums = (
            F.sum(F.lit(expr).cast("bigint")).alias(name)
            for name, expr in exprs.items()
        )
        zeros = {name: F.lit(0) for name in metrics if name not in exprs}
        return df.groupBy("source").agg(*sums).withColumns(zeros)

    partial_counts = [
        sum_by_source(
            create_literal_df(streets.sparkSession, source_names, "source string"),
            n_read=0,
        ),
        sum_by_source(dimension.street_entries(streets), n_read=1, n_kept=1),
        sum_by_source(
            fallbacks,
            n_read=1,
            n_no_code=has_no_code,
            n_covered=is_covered,
            n_kept=~has_no_code & ~is_covered,
        ),
        sum_by_source(deduplicated, n_joined=F.col("n_joined"), n_distinct=1),
    ]
    return (
        union_all(partial_counts)
        .groupBy("source")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )


def shadowed_fallback_rows(sources: Sources) -> DataFrame:
    """Return fallback rows that are dropped because a street has the same postal code.

    `same_place` is true if any such street also has the same locality and state.
    """
    streets = dimension.street_entries(sources[STREETS])
    street_counts = streets.groupBy("cep").agg(F.count("*").alias("n_streets"))
    location_key = ["cep", "loc_nu", "uf"]
    fallbacks = dimension.fallback_entries(sources).select(
        "source", "record_nu", *location_key
    )
    shadowed = salted_join(fallbacks, street_counts, ["cep"], "inner")
    flagged = flag_matches(
        shadowed, streets, location_key, "same_place", keys_like=fallbacks
    )
    return flagged.select("source", "record_nu", "cep", "n_streets", "same_place")


def orphan_references(sources: Sources) -> DataFrame:
    """Find locality and district foreign keys that are null, unmatched or in another state."""
    lookups = _union_lookup_tables(sources)
    join_key = ["lookup", "number"]
    flagged = flag_matches(
        _extract_foreign_keys(sources), lookups, [*join_key, "ufe_sg"], "is_sound"
    )
    orphans = flag_matches(
        materialize(flagged.where("NOT is_sound")).read(), lookups, join_key, "found"
    )
    problem = (
        F.when(F.col("number").isNull(), "no_value")
        .when(F.col("found"), "other_state")
        .otherwise("missing")
    )
    return orphans.select(
        "table_name",
        "record_nu",
        "column_name",
        F.col("number").alias("ref_nu"),
        problem.alias("problem"),
    )


def conflicting_lookup_keys(sources: Sources) -> DataFrame:
    """Find duplicate locality and district IDs and count the rows that look them up."""
    key = ["lookup", "number"]
    duplicates = (
        _union_lookup_tables(sources)
        .where(F.col("number").isNotNull())
        .groupBy(*key)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(F.struct("ufe_sg", "name")).alias("n_variants"),
        )
        .where(F.col("n_rows") > 1)
    )
    ref_counts = (
        _extract_foreign_keys(sources)
        .where(F.col("table_name") != DISTRICTS)
        .groupBy(*key)
        .count()
    )
    return duplicates.join(ref_counts, key, "left").select(
        F.col("lookup").alias("table_name"),
        F.col("number").alias("key_nu"),
        "n_rows",
        "n_variants",
        F.coalesce("count", F.lit(0)).alias("n_referring"),
    )


def code_formats(sources: Sources) -> DataFrame:
    """Count rows and distinct postal codes by source and code class.

    `n_hidden` counts rows that bypass street precedence only because their code contains
    formatting characters.
    """
    key = ["source", "code_class"]
    classified = dimension.all_entries(sources).withColumn(
        "code_class", code_class("cep")
    )
    totals = classified.groupBy(*key).agg(
        F.count("*").alias("n_rows"), F.count_distinct("cep").alias("n_codes")
    )
    # Both sides are aggregated by postal code before each join, so plain joins have no skew.
    street_codes = sources[STREETS].select("cep").dropna().distinct()
    missed_matches = (
        classified.where(F.col("code_class") == "decorated")
        .groupBy(*key, "cep")
        .agg(F.count("*").alias("n_hidden"))
        .join(street_codes, "cep", "anti")
        .groupBy(*key, digits("cep").alias("cep"))
        .agg(F.sum("n_hidden").alias("n_hidden"))
        .join(street_codes, "cep", "semi")
        .groupBy(*key)
        .agg(F.sum("n_hidden").alias("n_hidden"))
    )
    report = totals.join(missed_matches, key, "left").fillna(0, "n_hidden")
    return report.withColumnRenamed("source", "table_name")


def cleaning_collisions(sources: Sources) -> DataFrame:
    """Find street names that export cleaning produces from multiple distinct source values."""
    token_input = separators_to_commas("rua")
    names = dimension.all_entries(sources).select(
        "rua", remove_quotes(token_input).alias("stored_text")
    )
    # Filter early: every collision involves a name changed by cleaning, and those are rare.
    candidates = matched(
        names, names.where(F.col("rua") != F.col("stored_text")), ["stored_text"]
    )
    return (
        candidates.groupBy("stored_text", "rua")
        .count()
        .groupBy("stored_text")
        .agg(
            F.count("*").alias("n_raw"),
            F.count_distinct(token_input).alias("n_token_inputs"),
            F.sum("count").alias("n_rows"),
        )
        .where(F.col("n_raw") > 1)
    )


def find_quarantine_causes(df: DataFrame) -> DataFrame:
    """Find values that cannot be exported because they contain a separator or line break.

    `n_freed` counts the rows that would become valid if only that value were fixed.
    """
    string_columns = text_columns(df.schema)
    violations = [
        F.when(
            has_separator_or_line_break(name),
            F.struct(F.lit(name).alias("name"), F.col(name).alias("value")),
        )
        for name in string_columns
    ]
    invalid_rows = df.where(has_separator_or_line_break(*string_columns)).select(
        F.array_compact(F.array(*violations)).alias("offences")
    )
    return (
        invalid_rows.select(
            F.inline("offences").alias("column_name", "bad_value"),
            (F.size("offences") == 1).alias("is_alone"),
        )
        .groupBy("column_name", "bad_value")
        .agg(F.count("*").alias("n_rows"), F.count_if("is_alone").alias("n_freed"))
    )


def _union_lookup_tables(sources: Sources) -> DataFrame:
    return union_all(
        sources[table].select(
            F.lit(table).alias("lookup"),
            F.col(id_column).alias("number"),
            "ufe_sg",
            F.col(name_column).alias("name"),
        )
        for table, (id_column, name_column) in LOOKUPS.items()
    )


def _extract_foreign_keys(sources: Sources) -> DataFrame:
    """Return one row per foreign key value, scanning each table once."""

    def foreign_key_struct(column: str, lookup: str) -> Column:
        return F.struct(
            F.lit(column).alias("column_name"),
            F.lit(lookup).alias("lookup"),
            F.col(column).alias("number"),
        )

    return union_all(
        sources[table].select(
            F.lit(table).alias("table_name"),
            sources[table][0].alias("record_nu"),
            "ufe_sg",
            F.inline(F.array(*(foreign_key_struct(*key) for key in keys.items()))),
        )
        for table, keys in FOREIGN_KEYS.items()
    )
