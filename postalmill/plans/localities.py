"""Resolve the hierarchy of villages, sub-towns and municipalities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postalmill.operators.graph import resolve_chains
from postalmill.operators.joins import matched
from postalmill.sources.batches import materialize


def find_root_localities(localities: DataFrame) -> DataFrame:
    """Return each locality with its root locality and its `depth` in the hierarchy.

    Unknown parents and self-references are ignored. If several parents remain, the smallest ID is
    used. A parent chain that enters a cycle has no root and is flagged with `in_loop`.
    """
    locality_ids = localities.select("loc_nu").dropna().distinct()
    parent_refs = localities.select("loc_nu", "loc_nu_sub").where(
        "loc_nu_sub <> loc_nu"
    )
    parents = (
        matched(parent_refs, locality_ids.toDF("loc_nu_sub"), ["loc_nu_sub"])
        .groupBy(F.col("loc_nu").alias("node"))
        .agg(F.min("loc_nu_sub").alias("target"))
    )
    chains = resolve_chains(materialize(parents).read())
    is_root = F.col("node").isNull()
    return locality_ids.join(chains, F.col("loc_nu") == F.col("node"), "left").select(
        "loc_nu",
        F.when(is_root, F.col("loc_nu")).otherwise(F.col("end")).alias("root_nu"),
        F.when(is_root, 0).otherwise(F.col("n_steps")).cast("int").alias("depth"),
        (~is_root & F.col("end").isNull()).alias("in_loop"),
    )
