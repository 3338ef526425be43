"""Lookups for user-entered addresses. Every job returns at most one row per `addr_id`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postalmill.functions.codes import typed_code
from postalmill.functions.text import search_form
from postalmill.functions.tokens import derive_token
from postalmill.operators.choose import unique_value_or_null
from postalmill.operators.edit_distance import edit_distance_join
from postalmill.operators.graph import resolve_chains
from postalmill.operators.joins import (
    HotKeys,
    flag_matches,
    matched,
    salted_join,
    unmatched,
)
from postalmill.operators.ordering import OrderedGroups
from postalmill.plans import changes
from postalmill.plans.dimension import fallback_entries
from postalmill.plans.pseudonyms import typed_street_token
from postalmill.plans.refresh import loadable_rows
from postalmill.schemas import STREETS
from postalmill.sources.batches import materialize, materialize_all
from postalmill.sources.inputs import Sources


def get_unambiguous_values_by_code(
    warehouse: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return `n_matches` and each column's unique non-null value (null if ambiguous) per code."""
    unique_values = (unique_value_or_null(name).alias(name) for name in columns)
    with_code = warehouse.where(F.col("codigo").isNotNull())
    return with_code.groupBy("codigo").agg(
        F.count("*").alias("n_matches"), *unique_values
    )


def enrich(addresses: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Enrich each address with the attributes that its postal code uniquely determines."""
    codes = addresses.select("addr_id", typed_code("cep").alias("codigo"))
    lookup = get_unambiguous_values_by_code(
        warehouse, ["uf", "cod_cidade", "cidade", "bairro", "rua"]
    )
    return salted_join(codes.distinct(), lookup, ["codigo"], keys_like=codes).fillna(
        0, "n_matches"
    )


def forward_codes(
    addresses: DataFrame, streets: DataFrame, feed: DataFrame
) -> DataFrame:
    """Resolve the new code for addresses whose code was superseded and has no current street.

    `final_code` is the first code in the successor chain that a current street uses. If there is
    none, it is the last code in the chain and `is_dead_end` is true.
    """
    current_streets = changes.with_changes_applied(
        streets.select("log_nu", "cep"), feed
    )
    active_codes = materialize(current_streets.select("cep").distinct()).read()
    retired_edges = materialize(
        changes.code_moves(feed).join(active_codes.toDF("node"), "node", "anti")
    ).read()
    resolved = flag_matches(
        resolve_chains(retired_edges), active_codes.toDF("end"), ["end"], "is_live"
    )
    code_mapping = resolved.select(
        F.col("node").alias("codigo"),
        F.col("end").alias("final_code"),
        F.col("n_steps").cast("int"),
        (~F.col("is_live")).alias("is_dead_end"),
    )
    codes = addresses.select("addr_id", typed_code("cep").alias("codigo"))
    return salted_join(codes, code_mapping, ["codigo"], "inner").distinct()


def check_codes_at_entry(
    addresses: DataFrame, sources: Sources, feed: DataFrame
) -> DataFrame:
    """Count the streets using each address's code, both as of its entry time and currently.

    A code is valid if a street or a fallback source has it; fallback codes are valid at all times.
    Address entries and street changes share one timeline per code, which avoids joining addresses
    to individual streets.
    """
    event_keys = ["codigo", "entered_at"]
    entered = addresses.select(
        "addr_id", "entered_at", typed_code("cep").alias("codigo")
    )
    deltas = changes.code_counts_over_time(sources[STREETS], feed).toDF(
        *event_keys, "gain"
    )
    events = deltas.union(entered.select(*event_keys, F.lit(0))).where(
        F.col("codigo").isNotNull()
    )
    timeline = materialize(
        events.groupBy(*event_keys).agg(F.sum("gain").alias("gain"))
    ).read()
    as_of_counts = OrderedGroups.of(
        timeline, ["codigo"], ["entered_at"]
    ).with_running_total("n_streets_then", F.col("gain"))
    fallbacks = fallback_entries(sources).select("cep", F.lit(0), F.lit(True))
    current_counts = (
        timeline.select("codigo", "gain", F.lit(False).alias("is_fallback"))
        .union(fallbacks)
        .groupBy("codigo")
        .agg(
            F.sum("gain").alias("n_streets_now"),
            F.bool_or("is_fallback").alias("is_fallback"),
        )
    )
    hot_keys = HotKeys(entered, event_keys, ["codigo"])
    joined = salted_join(
        entered.distinct(),
        as_of_counts.result().drop("gain"),
        event_keys,
        keys_like=hot_keys,
    )
    joined = salted_join(joined, current_counts, ["codigo"], keys_like=hot_keys)
    joined = joined.fillna(
        {"n_streets_then": 0, "n_streets_now": 0, "is_fallback": False}
    )
    validity_flags = {
        f"valid_{suffix}": (F.col(f"n_streets_{suffix}") > 0) | F.col("is_fallback")
        for suffix in ("then", "now")
    }
    return joined.withColumns(validity_flags).drop("is_fallback")


def address_tokens(addresses: DataFrame, salt: str) -> DataFrame:
    """Return the codes and street tokens that the address data owner shares for matching."""
    entered = addresses.select(
        "addr_id", typed_code("cep").alias("codigo"), "rua"
    ).distinct()
    return entered.select("addr_id", "codigo", typed_street_token(salt))


def dimension_tokens(dimension: DataFrame, salt: str) -> DataFrame:
    """Return the codes and street tokens that a refresh with this salt would store."""
    df = loadable_rows(dimension).select("codigo", "token_input").dropna().distinct()
    return df.select("codigo", derive_token("token_input", salt).alias("rua_hash"))


def match_by_token(addresses: DataFrame, reference: DataFrame) -> DataFrame:
    """Match addresses to reference data using only `codigo` and `rua_hash`.

    Both inputs must be tokenized with the same salt. Adds `n_codes`, the number of reference codes
    for the token, and `confirmed`, which is true if the address's code is one of them.
    """
    join_keys = ["codigo", "rua_hash"]
    addresses, known_pairs = materialize_all(
        addresses, reference.select(*join_keys).distinct()
    )
    code_counts = known_pairs.groupBy("rua_hash").agg(
        F.count("codigo").alias("n_codes")
    )
    with_counts = salted_join(addresses, code_counts, ["rua_hash"])
    confirmed_pairs = known_pairs.withColumn("confirmed", F.lit(True))
    flagged = salted_join(with_counts, confirmed_pairs, join_keys, keys_like=addresses)
    return flagged.fillna({"n_codes": 0, "confirmed": False})


def suggest_codes(
    addresses: DataFrame, warehouse: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest replacements for missing or unknown codes by fuzzy matching streets in the same city.

    The lowest edit distance is preferred, then the smallest code, then the smallest stored street
    name. The suggestion is null if no street is within `max_distance`. Each distinct input street
    is looked up once per city, and fuzzy matching runs only for those without an exact match.
    """
    city_keys = ["state", "city"]
    city_exprs = search_form("uf").alias("state"), search_form("cidade").alias("city")
    entered = addresses.select(
        "addr_id", "uf", "cidade", "rua", typed_code("cep").alias("codigo")
    )
    unresolved = unmatched(entered, warehouse, ["codigo"]).select(
        "addr_id", *city_exprs, search_form("rua").alias("typed")
    )
    streets = (
        warehouse.where(F.col("codigo").isNotNull())
        .groupBy(*city_exprs, search_form("rua").alias("street"))
        .agg(F.min(F.struct("codigo", "rua")).alias("stored"))
    )
    unresolved, streets = materialize_all(unresolved.distinct(), streets)
    lookup = streets.withColumnRenamed("street", "typed")
    queries = unresolved.select(*city_keys, "typed").dropna().distinct()
    queries = materialize(queries.join(lookup, [*city_keys, "typed"], "left")).read()
    exact_matches = queries.where(F.col("stored").isNotNull()).withColumn(
        "distance", F.lit(0)
    )
    fuzzy_queries = queries.where(F.col("stored").isNull()).drop("stored")
    candidates = matched(streets, fuzzy_queries, city_keys)
    fuzzy_matches = edit_distance_join(
        fuzzy_queries, candidates, city_keys, ("typed", "street"), max_distance
    )
    best_matches = (
        exact_matches.unionByName(fuzzy_matches.drop("street"))
        .groupBy(*city_keys, "typed")
        .agg(F.min(F.struct("distance", "stored")).alias("best"))
    )
    return salted_join(unresolved, best_matches, [*city_keys, "typed"]).select(
        "addr_id",
        F.col("best.stored.codigo").alias("suggested_code"),
        F.col("best.stored.rua").alias("suggested_rua"),
        "best.distance",
    )
