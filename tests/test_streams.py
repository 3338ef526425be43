"""Test that streaming results are independent of arrival order, batching and restarts."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from postalmill.queries import sql
from postalmill.queries.catalog import QUERIES
from postalmill.queries.workspace import Workspace
from postalmill.schemas import ADDRESSES, FILE_LINES, SCHEMAS, STREET_CHANGES
from postalmill.session import STATE_STORE_SETTINGS
from postalmill.sources import tables
from postalmill.sources.batches import write_batch
from postalmill.sources.tables import IdempotencyKey, Table
from postalmill.streaming import changes, dimension
from postalmill.streaming.dimension import IncrementalDimension
from tests.helpers import (
    make_arrow_table,
    assert_equals_sql,
    assert_same_rows,
    make_df,
    write_data_dir,
)
from tests.odd_tables import START, generate_edge_case_rows

FEEDS = {
    "stream_load_lines": FILE_LINES,
    "stream_upsert_streets": STREET_CHANGES,
    "stream_maintain_dimension": STREET_CHANGES,
    "stream_daily_changes": STREET_CHANGES,
    "stream_pseudonymize_addresses": ADDRESSES,
    "stream_unknown_codes": ADDRESSES,
}


class Inbox:
    """An input directory whose streaming source table starts empty and receives Parquet files."""

    def __init__(self, path, feed, **table_rows):
        self.schema = SCHEMAS[feed]
        self.folder = path / f"{feed}.parquet"
        self.folder.mkdir(parents=True)
        self.data_dir = write_data_dir(path, **table_rows)

    def deliver(self, rows):
        name = f"delivery-{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(rows, self.schema), self.folder / "_incomplete")
        (self.folder / "_incomplete").rename(self.folder / name)


@pytest.mark.parametrize("name", FEEDS)
def test_handles_late_data_duplicates_and_mid_batch_failure(
    spark, settings, tmp_path, monkeypatch, name
):
    settings({"spark.sql.shuffle.partitions": "2"})
    table_rows = generate_edge_case_rows(4)
    work_dir = str(tmp_path / "work")
    rows = table_rows[FEEDS[name]]
    inbox = Inbox(tmp_path / "data", FEEDS[name], **table_rows)
    inbox.deliver(rows[::2])
    QUERIES[name](spark, inbox.data_dir, work_dir)

    # File lines are delivered exactly once; other feeds may redeliver rows from an earlier batch.
    inbox.deliver(rows[1::2] + ([] if FEEDS[name] == FILE_LINES else rows[:20]))
    append_once = Table.append_once

    def append_then_fail(table, batch, idempotency_key):
        append_once(table, batch, idempotency_key)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, "append_once", append_then_fail)
        QUERIES[name](spark, inbox.data_dir, work_dir)

    result_df = QUERIES[name](spark, inbox.data_dir, work_dir)
    assert_equals_sql(result_df, sql.load_statement(name), inbox.data_dir)
    workspace = Workspace(spark, inbox.data_dir, work_dir)
    if name == "stream_load_lines":
        rejected_df = workspace.quarantine("streamed_lines").read()
        assert_equals_sql(
            rejected_df, sql.load_statement("rejected_lines"), inbox.data_dir
        )
    if name == "stream_upsert_streets":
        is_invalid = "log_nu IS NULL OR operacao IS NULL OR operacao = 'upd'"
        rejected_df = workspace.quarantine("streamed_changes").read()
        assert_same_rows(rejected_df, workspace.read(STREET_CHANGES).where(is_invalid))


@pytest.mark.parametrize("name", FEEDS)
def test_source_without_files_produces_empty_table(spark, tmp_path, name):
    assert QUERIES[name](spark, Inbox(tmp_path, FEEDS[name]).data_dir).isEmpty()


def test_fallback_rows_exist_only_while_no_street_uses_the_postal_code(spark, tmp_path):
    inbox = Inbox(
        tmp_path / "data",
        STREET_CHANGES,
        log_logradouro=[dict(log_nu=1, cep="1", log_no="A")],
        log_cpc=[dict(cep=code, cpc_endereco="box") for code in "12"],
    )
    workspace = Workspace(spark, inbox.data_dir, str(tmp_path / "work"))
    incremental_dim = IncrementalDimension(
        workspace.sources(), workspace.folder / "live", max_unmerged=2
    )
    for change_id, operation, code, expected in [
        (1, "UPD", "2", [("1", "box"), ("2", " A")]),
        (3, "DEL", "2", [("1", "box"), ("2", "box")]),
        (2, "UPD", "1", [("1", "box"), ("2", "box")]),
    ]:
        change = dict(
            change_id=change_id, changed_at=START, operacao=operation, cep=code
        )
        inbox.deliver([change | dict(log_nu=1, log_no="A")])
        incremental_dim.follow(workspace.feed(STREET_CHANGES)).catch_up(
            workspace.checkpoint("live")
        )
        assert_same_rows(incremental_dim.read().select("cep", "rua"), expected)


def test_batch_write_volume_is_independent_of_history_and_scratch_is_cleaned_up(
    spark, tmp_path, monkeypatch
):
    streets = [
        dict(log_nu=street_id, cep=str(street_id), log_no="A")
        for street_id in range(500)
    ]
    inbox = Inbox(tmp_path / "data", STREET_CHANGES, log_logradouro=streets)
    workspace = Workspace(spark, inbox.data_dir, str(tmp_path / "work"))
    written_batches = []
    incremental_dim = IncrementalDimension(
        workspace.sources(), workspace.folder / "live"
    )

    def spy_write_batch(*args):
        written_batches.append(write_batch(*args))
        return written_batches[-1]

    def rename_and_count_written_rows(street_rows):
        job = incremental_dim.follow(workspace.feed(STREET_CHANGES))
        change = dict(changed_at=START, operacao="UPD", log_no="B")
        inbox.deliver(
            [row | change | dict(change_id=row["log_nu"]) for row in street_rows]
        )
        written_batches.clear()
        job.catch_up(workspace.checkpoint("live"))
        return sum(batch.n_rows for batch in written_batches)

    for module in (dimension, tables):
        monkeypatch.setattr(module, "write_batch", spy_write_batch)
    baseline_count = rename_and_count_written_rows(streets[:1])
    rename_and_count_written_rows(streets[1:-1])
    assert rename_and_count_written_rows(streets[-1:]) == baseline_count < 20
    assert all(
        batch.folder.exists() == ("/live/" in batch.folder.path)
        for batch in written_batches
    )
    assert_same_rows(incremental_dim.read().groupBy("rua").count(), [(" B", 500)])


def test_uses_rocksdb_state_store_in_unconfigured_session(spark, tmp_path):
    session = spark.newSession()
    inbox = Inbox(tmp_path / "data", STREET_CHANGES)
    for name in STATE_STORE_SETTINGS:
        session.conf.unset(name)
    inbox.deliver([dict(change_id=1, changed_at=START, received_at=START)])
    QUERIES["stream_daily_changes"](session, inbox.data_dir, str(tmp_path))
    assert "RocksDB" in (tmp_path / "checkpoints/daily_changes/offsets/0").read_text()


def test_upserts_are_compacted_periodically(spark, folder):
    counts = replace(changes.daily_count_table(folder), max_unmerged=2)
    update_df = make_df(
        spark, [(START.date(), None, 1)], "change_day date, ufe_sg string, n bigint"
    )
    for batch_id in (0, 1, 2, 2, 3):
        counts.upsert(update_df, IdempotencyKey("feed", batch_id))
        assert len(counts.table.folders) <= 2
    assert_same_rows(counts.read(), [(START.date(), None, 4)])


def test_job_runs_with_processing_time_trigger(spark, tmp_path):
    inbox = Inbox(tmp_path / "data", STREET_CHANGES)
    workspace = Workspace(spark, inbox.data_dir, str(tmp_path / "work"))
    state_table = changes.street_state_table(workspace.folder / "states")
    job = changes.upsert_streets(
        workspace.feed(STREET_CHANGES), state_table, workspace.quarantine("changes")
    )
    query = job.start(workspace.checkpoint("states"), every="100 milliseconds")
    try:
        inbox.deliver([dict(change_id=1, changed_at=START, operacao="INS", log_nu=7)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(state_table.read().select("log_nu", "is_deleted"), [(7, False)])
