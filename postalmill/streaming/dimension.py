"""Incremental maintenance of the dimension from a stream of street changes.

Rows are grouped by a rebuild key, and each group can be rebuilt independently: the rows of one
street name under one postal code, or the fallback rows of one code. A micro-batch rebuilds only the
affected keys, so a change to one street does not rewrite the many others that share its code.

Stored rows include their key's `street` (null for fallback rows) and the `revision` that wrote
them. A batch appends its new rows, plus a tombstone per affected key that supersedes older rows.

The source tables and the states of changed streets are clustered by their lookup keys, so a batch
reads and writes only the data for its own streets and their codes.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postalmill.functions.text import format_street
from postalmill.operators.clustered import Clustering
from postalmill.operators.joins import matched, salted_join
from postalmill.operators.precedence import find_uncovered_rows
from postalmill.plans import dimension
from postalmill.plans.changes import (
    CHANGE_ORDER,
    latest_states,
    changes_to_street_states,
)
from postalmill.schemas import DIMENSION_COLUMNS, DISTRICTS, LOCALITIES, STREETS
from postalmill.session import run_concurrently
from postalmill.sources.batches import write_batch
from postalmill.sources.folders import Folder, temporary_folder
from postalmill.sources.inputs import Sources
from postalmill.sources.tables import IdempotencyKey, Table
from postalmill.streaming.rolling import MAX_UNMERGED_BATCHES, MergeOnReadTable
from postalmill.streaming.runner import StreamJob

_REBUILD_KEY = ("cep", "street")
_FALLBACKS = "fallbacks"
_CLUSTERINGS = {
    STREETS: Clustering("log_nu", "cep"),
    _FALLBACKS: Clustering("cep"),
    LOCALITIES: Clustering("loc_nu"),
    DISTRICTS: Clustering("bai_nu"),
}
_UNUSED_COLUMNS = ("log_complemento", "log_no_abrev")


class IncrementalDimension:
    """The dimension built from static source tables plus all street changes processed so far."""

    def __init__(
        self, sources: Sources, folder: Folder, max_unmerged: int = MAX_UNMERGED_BATCHES
    ):
        self._spark = folder.spark
        self._sources = sources
        self._copies = {name: Table(folder / "sources" / name) for name in _CLUSTERINGS}
        self._rows = MergeOnReadTable(
            Table(folder / "rows"), _drop_superseded_rows, max_unmerged
        )
        self._states = MergeOnReadTable(
            Table(folder / "street_states"), _drop_old_states, max_unmerged
        )

    def read(self) -> DataFrame:
        """Read the dimension as of the last committed batch."""
        return self._rows.read().select(*DIMENSION_COLUMNS)

    def follow(self, changes_df: DataFrame) -> StreamJob:
        """Run the initial load if needed, and return the job that maintains the dimension."""
        if not self._rows.table.version:
            self._start()
        states_df = changes_to_street_states(changes_df).drop(*_UNUSED_COLUMNS)
        self._states.table.create_if_missing(
            _CLUSTERINGS[STREETS].arrange(states_df).schema
        )
        return StreamJob(states_df, self._apply)

    def _start(self) -> None:
        sources = dict(self._sources) | {
            STREETS: self._sources[STREETS].drop(*_UNUSED_COLUMNS),
            _FALLBACKS: dimension.fallback_entries(self._sources),
        }

        def write_clustered_copy(name: str) -> None:
            self._copies[name].replace(
                _CLUSTERINGS[name].arrange(sources[name].distinct())
            )

        rows = _to_stored_rows(dimension.build_candidates(self._sources), revision=0)
        initial_batch, *_ = run_concurrently(
            self._spark,
            partial(write_batch, rows, self._rows.table.new_folder()),
            *(partial(write_clustered_copy, name) for name in _CLUSTERINGS),
        )
        self._rows.table.replace(initial_batch)

    def _apply(self, batch_df: DataFrame, write_key: IdempotencyKey) -> None:
        # Commit the states last, so a replayed batch still finds its streets' previous keys.
        with temporary_folder(self._spark, "changes") as scratch:
            incoming_df = _materialize(latest_states(batch_df), scratch)
            if not self._rows.table.has(write_key):
                self._rows.upsert(self._updates(incoming_df, scratch), write_key)
            self._states.upsert(_CLUSTERINGS[STREETS].arrange(incoming_df), write_key)

    def _updates(self, incoming_df: DataFrame, scratch: Folder) -> DataFrame:
        """Return rebuilt rows and tombstones for the old and new keys of changed streets."""
        street_and_fallback = F.explode(F.array(format_street(), F.lit(None))).alias(
            "street"
        )
        changed_df = self._versions("log_nu", incoming_df).unionByName(incoming_df)
        keys_df = _materialize(
            changed_df.select("cep", street_and_fallback).distinct(), scratch
        )

        versions_df = _materialize(
            self._versions("cep", keys_df).unionByName(incoming_df), scratch
        )
        streets_df = _materialize(
            dimension.street_entries(self._current(versions_df, incoming_df)), scratch
        )
        rebuilt_df = matched(
            streets_df, keys_df.toDF("cep", "rua"), ["cep", "rua"], nulls_equal=True
        )
        fallbacks_df = find_uncovered_rows(
            self._look_up(_FALLBACKS, keys_df), streets_df, "cep"
        )
        entries_df = _materialize(rebuilt_df.unionByName(fallbacks_df), scratch)

        lookups = {
            name: self._look_up(name, entries_df) for name in (LOCALITIES, DISTRICTS)
        }
        revision = self._rows.table.version
        rows = _to_stored_rows(dimension.with_names(entries_df, lookups), revision)
        tombstones_df = keys_df.withColumns(
            {"revision": F.lit(revision), "is_marker": F.lit(True)}
        )
        return rows.unionByName(tombstones_df, allowMissingColumns=True)

    def _versions(self, key: str, keys_df: DataFrame) -> DataFrame:
        """Look up staged street rows (null `changed_at`) and states from earlier batches."""
        staged_df = self._copies[STREETS].read()
        states_df = self._states.table.read()
        versions_df = staged_df.unionByName(states_df, allowMissingColumns=True)
        return _CLUSTERINGS[STREETS].look_up(versions_df, key, keys_df)

    def _current(self, versions_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Return the street versions that are neither deleted nor superseded by a later state."""
        states_df = _CLUSTERINGS[STREETS].look_up(
            self._states.table.read(), "log_nu", versions_df
        )
        order_key = F.struct(*CHANGE_ORDER)
        latest_df = (
            states_df.unionByName(incoming_df)
            .groupBy("log_nu")
            .agg(F.max(order_key).alias("latest"))
        )
        non_deleted_df = versions_df.where(~F.col("is_deleted").eqNullSafe(True))
        return salted_join(
            non_deleted_df,
            latest_df,
            ["log_nu"],
            "anti",
            where=order_key < F.col("latest"),
        )

    def _look_up(self, name: str, keys_df: DataFrame) -> DataFrame:
        clustering = _CLUSTERINGS[name]
        return clustering.look_up(self._copies[name].read(), *clustering.keys, keys_df)


def _materialize(rows: DataFrame, scratch: Folder) -> DataFrame:
    return write_batch(rows, scratch.fresh("rows")).read()


def _to_stored_rows(candidates_df: DataFrame, revision: int) -> DataFrame:
    street = F.when(F.col("source") == STREETS, F.col("rua")).alias("street")
    rows = dimension.sanitize_separators(
        candidates_df.select(*DIMENSION_COLUMNS, street).distinct()
    )
    return rows.withColumns({"revision": F.lit(revision), "is_marker": F.lit(False)})


def _drop_superseded_rows(stored: DataFrame) -> DataFrame:
    tombstones_df = (
        stored.where("is_marker")
        .groupBy(*_REBUILD_KEY)
        .agg(F.max("revision").alias("rebuilt_in"))
    )
    is_older = F.col("revision") < F.col("rebuilt_in")
    rows = stored.where(~F.col("is_marker"))
    return salted_join(
        rows, tombstones_df, _REBUILD_KEY, "anti", nulls_equal=True, where=is_older
    )


def _drop_old_states(stored: DataFrame) -> DataFrame:
    clustering = _CLUSTERINGS[STREETS]
    return clustering.arrange(latest_states(clustering.rows(stored, "log_nu")))
