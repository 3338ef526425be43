"""Stable surrogate keys for the dimension, which is truncated and reloaded on every refresh."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postalmill.operators.ordering import MAX_UNSPLIT_GROUP_SIZE, OrderedGroups
from postalmill.sources.batches import materialize
from postalmill.sources.inputs import create_literal_df
from postalmill.sources.tables import Table

NATURAL_KEY = ("codigo", "uf", "cod_cidade", "bairro", "rua")
_KEYS_SCHEMA = (
    "postal_key bigint, codigo string, uf string, cod_cidade bigint, bairro string, rua string, "
    "first_update int, is_current boolean"
)


def update_surrogate_keys(
    snapshot: DataFrame, key_table: Table, max_whole_group: int = MAX_UNSPLIT_GROUP_SIZE
) -> None:
    """Assign sequential surrogate keys to a snapshot's new natural keys, in natural key order.

    `is_current` marks the keys present in the snapshot. Surrogate keys are never changed or
    reused. Rerunning the latest update leaves the table untouched.
    """
    next_version = key_table.version + 1
    existing = (
        key_table.read()
        if next_version > 1
        else create_literal_df(key_table.spark, [], _KEYS_SCHEMA)
    )
    incoming = snapshot.select(*NATURAL_KEY, F.lit(True).alias("is_listed"))
    merged = existing.unionByName(incoming, allowMissingColumns=True).groupBy(
        *NATURAL_KEY
    )
    merged = materialize(
        merged.agg(
            F.max("postal_key").alias("postal_key"),
            F.coalesce(F.max("first_update"), F.lit(next_version)).alias(
                "first_update"
            ),
            F.max("is_current").alias("was_current"),
            F.max("is_listed").isNotNull().alias("is_current"),
        )
    ).read()
    is_unchanged = F.col("is_current").eqNullSafe(F.col("was_current"))
    max_key, n_changed = merged.agg(
        F.max("postal_key"), F.count_if(~is_unchanged)
    ).first()
    if next_version > 1 and not n_changed:
        return

    is_new = F.col("postal_key").isNull()
    new_keys = (
        OrderedGroups.of(
            merged.where(is_new), ["first_update"], NATURAL_KEY, max_whole_group
        )
        .with_running_total("postal_key", F.lit(1))
        .result()
        .withColumn("postal_key", F.col("postal_key") + (max_key or 0))
    )
    key_table.replace(
        merged.where(~is_new).unionByName(new_keys).select(existing.columns)
    )
