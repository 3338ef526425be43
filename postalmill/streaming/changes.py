"""Streaming jobs for the street change data capture (CDC) feed.

There is no watermark, so late changes are never dropped. Jobs that maintain the latest state need
no deduplication, because applying a change is idempotent. The counting job deduplicates on
`change_id` using Spark's state store.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postalmill.plans import changes as rules
from postalmill.session import run_concurrently
from postalmill.sources.batches import write_batch
from postalmill.sources.folders import Folder
from postalmill.sources.tables import IdempotencyKey, Table
from postalmill.streaming.rolling import MergeOnReadTable
from postalmill.streaming.runner import StreamJob

_DAY_AND_STATE = ("change_day", "ufe_sg")


def street_state_table(folder: Folder) -> MergeOnReadTable:
    """Return the table holding the latest state of each changed street."""
    return MergeOnReadTable(Table(folder), rules.latest_states)


def upsert_streets(
    changes_df: DataFrame, states: MergeOnReadTable, quarantine: Table
) -> StreamJob:
    """Build a job that upserts into a `street_state_table` and quarantines every invalid record."""
    states.table.create_if_missing(rules.changes_to_street_states(changes_df).schema)
    quarantine.create_if_missing(changes_df.schema)

    def process_batch(batch_df: DataFrame, write_key: IdempotencyKey) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: quarantine.append_once(
                batch_df.where(~rules.is_valid_change()), write_key
            ),
            lambda: states.upsert(
                rules.latest_states(rules.changes_to_street_states(batch_df)), write_key
            ),
        )

    return StreamJob(changes_df, process_batch)


def daily_count_table(folder: Folder) -> MergeOnReadTable:
    """Return the table of change counts per day and federal state."""
    return MergeOnReadTable(Table(folder), _sum_daily_counts)


def count_daily(
    changes_df: DataFrame, counts: MergeOnReadTable, late_hours: int = 24
) -> StreamJob:
    """Build a job that updates a `daily_count_table` with per-operation and late-arrival counts."""
    is_insert, is_update, is_delete = (
        F.col("operacao").eqNullSafe(op)
        for op in (rules.INSERT, rules.UPDATE, rules.DELETE)
    )
    deadline = F.col("changed_at") + F.make_dt_interval(hours=F.lit(late_hours))
    count_conditions = {
        "n_changes": F.lit(True),
        "n_inserts": is_insert,
        "n_updates": is_update,
        "n_deletes": is_delete,
        "n_other": ~(is_insert | is_update | is_delete),
        "n_late": F.col("received_at") > deadline,
    }
    indicators_df = changes_df.select(
        "change_id",
        F.col("changed_at").cast("date").alias("change_day"),
        "ufe_sg",
        *(
            condition.cast("bigint").alias(name)
            for name, condition in count_conditions.items()
        ),
    )
    deduplicated_df = indicators_df.dropDuplicates(["change_id"]).drop("change_id")
    counts.table.create_if_missing(deduplicated_df.schema)

    def process_batch(batch_df: DataFrame, write_key: IdempotencyKey) -> None:
        # Evaluate replayed batches too; otherwise the state store would miss their change IDs.
        counts.upsert(
            write_batch(_sum_daily_counts(batch_df), counts.table.new_folder()),
            write_key,
        )

    return StreamJob(deduplicated_df, process_batch)


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name) for name in counts.columns if name not in _DAY_AND_STATE
    )
    return counts.groupBy(*_DAY_AND_STATE).agg(*sums)
