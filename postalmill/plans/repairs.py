"""Repair street foreign keys before a refresh so that streets join to their city and district.

A value is updated only when the lookup tables yield exactly one candidate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postalmill.operators.choose import unique_value_or_null
from postalmill.operators.joins import (
    HotKeys,
    flag_matches,
    matched,
    splittable_join,
    salted_join,
)
from postalmill.schemas import STREET_COLUMNS
from postalmill.sources.batches import materialize
from postalmill.sources.tables import TargetTable


def repair_streets(
    streets: TargetTable,
    localities: DataFrame,
    districts: DataFrame,
    audit_log: TargetTable,
) -> DataFrame:
    """Apply `with_repairs`, log the changed rows, then write and return the repaired streets."""
    repaired = materialize(with_repairs(streets.read(), localities, districts)).read()
    is_unchanged = F.expr("loc_nu <=> old_loc_nu AND ufe_sg <=> old_ufe_sg")
    if audit_log.append(repaired.where(~is_unchanged)).n_rows:
        streets.replace(repaired.select(*STREET_COLUMNS))
    return repaired


def with_repairs(
    streets: DataFrame, localities: DataFrame, districts: DataFrame
) -> DataFrame:
    """Return all streets with repaired keys, plus `old_loc_nu`, `old_ufe_sg` and `has_city`.

    An unknown locality is replaced with the locality of the street's district. The state is then
    set to the one shared by the district and the locality. `has_city` reflects the repaired keys.
    """
    location_key = ["bai_nu_ini", "loc_nu"]
    city_key = ["loc_nu", "ufe_sg"]
    districts = districts.select(F.col("bai_nu").alias("bai_nu_ini"), *city_key)
    locality_lookup = matched(districts.select(*location_key), localities, ["loc_nu"])
    locality_lookup = locality_lookup.groupBy("bai_nu_ini").agg(
        unique_value_or_null("loc_nu").alias("home")
    )

    df = streets.withColumns({f"old_{name}": F.col(name) for name in city_key})
    hot_keys = HotKeys(streets, ["loc_nu"], ["bai_nu_ini"])
    df = flag_matches(df, localities, ["loc_nu"], "is_known", keys_like=hot_keys)
    df = salted_join(
        df,
        locality_lookup,
        ["bai_nu_ini"],
        where=~F.col("is_known"),
        keys_like=hot_keys,
    )
    df = df.withColumn("loc_nu", F.coalesce("home", "loc_nu")).drop("is_known", "home")
    df = materialize(df).read()

    district_states = districts.drop("loc_nu").distinct()
    candidates = splittable_join(
        df.select(*location_key).distinct(), district_states, location_key[:1], "inner"
    )
    valid_candidates = splittable_join(
        candidates, localities.select(*city_key).distinct(), city_key, "semi"
    )
    state_lookup = valid_candidates.groupBy(*location_key).agg(
        unique_value_or_null("ufe_sg").alias("state")
    )
    hot_keys = HotKeys(df, location_key, city_key)
    df = flag_matches(df, localities, city_key, "has_city", keys_like=hot_keys)
    df = salted_join(df, state_lookup, location_key, keys_like=hot_keys)
    repaired_columns = {
        "ufe_sg": F.coalesce("state", "ufe_sg"),
        "has_city": F.col("has_city") | F.col("state").isNotNull(),
    }
    return df.withColumns(repaired_columns).drop("state")
