"""Batch processing of the street change data capture (CDC) feed.

Changes may arrive late or more than once. They are applied in order of `changed_at`, then
`change_id`, so arrival order and duplicates do not affect any job in this module.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postalmill.operators.choose import get_latest_rows
from postalmill.operators.graph import resolve_chains
from postalmill.operators.joins import salted_join, unmatched
from postalmill.operators.ordering import MAX_UNSPLIT_GROUP_SIZE, OrderedGroups
from postalmill.schemas import STREET_COLUMNS
from postalmill.sources.batches import materialize
from postalmill.sources.tables import Table, TargetTable

INSERT, UPDATE, DELETE = "INS", "UPD", "DEL"
CHANGE_ORDER = ("changed_at", "change_id")


def is_valid_change() -> Column:
    """Check that a change has a street ID and a known operation. Never evaluates to null."""
    is_known_op = F.coalesce(
        F.col("operacao").isin(INSERT, UPDATE, DELETE), F.lit(False)
    )
    return F.col("log_nu").isNotNull() & is_known_op


def changes_to_street_states(changes: DataFrame) -> DataFrame:
    """Convert each valid change to the resulting street state (its after-image)."""
    return changes.where(is_valid_change()).select(
        *STREET_COLUMNS,
        "change_id",
        "changed_at",
        (F.col("operacao") == DELETE).alias("is_deleted"),
    )


def latest_states(states: DataFrame) -> DataFrame:
    """Return each street's latest state, keeping tombstones so late changes cannot undo deletes."""
    return get_latest_rows(states, ["log_nu"], CHANGE_ORDER)


def with_changes_applied(streets: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a batch of changes to a projection of the street table, which must include `log_nu`."""
    states = latest_states(changes_to_street_states(changes))
    return unmatched(streets, states, ["log_nu"]).union(
        _active_streets(states).select(streets.columns)
    )


def apply_changes(changes: DataFrame, streets: Table, quarantine: TargetTable) -> None:
    """Idempotently merge a batch of changes into the street table, quarantining invalid ones.

    Only files that contain a changed street are rewritten.
    """
    quarantine.replace(changes.where(~is_valid_change()).distinct())
    states = materialize(latest_states(changes_to_street_states(changes))).read()
    streets.merge(states.select("log_nu"), _active_streets(states))


def street_history(
    changes: DataFrame, max_whole_group: int = MAX_UNSPLIT_GROUP_SIZE
) -> DataFrame:
    """Build an SCD Type 2 history of each street, with version numbers and validity intervals.

    An insert or update opens a version unless the street is active and its code, type and name are
    unchanged. A version is closed by the next version or a delete.
    """
    tracked_cols = ("cep", "tlo_tx", "log_no")
    is_deleted = F.col("is_deleted")
    content = F.when(~is_deleted, F.struct(*tracked_cols))
    states = changes_to_street_states(changes).select(
        "log_nu", *CHANGE_ORDER, "is_deleted", *tracked_cols
    )
    states = materialize(states.distinct()).read()
    is_new_version = ~is_deleted & ~content.eqNullSafe(F.col("content_before"))
    return (
        OrderedGroups.of(states, ["log_nu"], CHANGE_ORDER, max_whole_group)
        .with_previous("content_before", content)
        .where(is_new_version | is_deleted)
        .with_running_total("version_no", is_new_version.cast("int"))
        .with_next("valid_to", F.col("changed_at"))
        .result()
        .where(~is_deleted)
        .select(
            "log_nu",
            F.col("version_no").cast("int"),
            *tracked_cols,
            F.col("changed_at").alias("valid_from"),
            "valid_to",
        )
    )


def code_counts_over_time(streets: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the street row count deltas (`gain`) for each `cep`, with their timestamps (`at`).

    Staged rows start at a null timestamp, which sorts before all others.
    """
    states = changes_to_street_states(changes).select(
        "log_nu", *CHANGE_ORDER, "is_deleted", "cep"
    )
    states = materialize(states.distinct()).read()
    versions = (
        OrderedGroups.of(states, ["log_nu"], CHANGE_ORDER)
        .with_next("until", F.col("changed_at"))
        .result()
        .where(~F.col("is_deleted"))
    )
    first_changes = states.groupBy("log_nu").agg(F.min("changed_at").alias("until"))
    staged = salted_join(streets.select("log_nu", "cep"), first_changes, ["log_nu"])
    interval_events = F.stack(
        F.lit(2), "changed_at", F.lit(1), "until", F.lit(-1)
    ).alias("at", "gain")
    deltas = staged.unionByName(versions, allowMissingColumns=True).select(
        "cep", interval_events
    )
    return deltas.where((F.col("gain") > 0) | F.col("at").isNotNull())


def code_moves(changes: DataFrame) -> DataFrame:
    """Return edges from each superseded code (`node`) to its successor (`target`).

    A code has a successor if it is the old code in the latest code change involving it. Each edge
    in a chain is therefore newer than the previous one, so the graph is acyclic.
    """
    old_code = F.col("cep_ant")
    new_code = F.col("cep")
    code_changes = changes.where(
        (F.col("operacao") == UPDATE)
        & (old_code != "")
        & (new_code != "")
        & (old_code != new_code)
    )
    endpoints = F.stack(F.lit(2), old_code, new_code, new_code, F.lit(None)).alias(
        "node", "target"
    )
    latest_edges = get_latest_rows(
        code_changes.select(endpoints, *CHANGE_ORDER), ["node"], CHANGE_ORDER
    )
    return latest_edges.select("node", "target").dropna()


def code_successors(changes: DataFrame) -> DataFrame:
    """Return each superseded code with its direct successor and the final code in its chain."""
    edges = materialize(code_moves(changes)).read()
    return edges.join(resolve_chains(edges), "node").select(
        F.col("node").alias("old_code"),
        F.col("target").alias("next_code"),
        F.col("end").alias("final_code"),
        F.col("n_steps").cast("int"),
    )


def _active_streets(states: DataFrame) -> DataFrame:
    return states.where(~F.col("is_deleted")).select(*STREET_COLUMNS)
