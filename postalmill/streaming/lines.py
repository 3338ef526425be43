"""Streaming ingestion of delimited text files."""

from pyspark.sql import DataFrame

from postalmill.plans.loads import REJECTED_COLUMNS, is_rejected, parse_lines
from postalmill.schemas import WAREHOUSE_COLUMNS
from postalmill.sources.batches import validate_rows
from postalmill.sources.tables import IdempotencyKey, Table
from postalmill.streaming.runner import StreamJob

_LOADED_COLUMNS = ("line_id", "file_name", *WAREHOUSE_COLUMNS)


def load_lines(lines_df: DataFrame, target: Table, quarantine: Table) -> StreamJob:
    """Build an exactly-once job that loads parsed lines and quarantines rejects with a reason."""
    parsed_df = parse_lines(lines_df)
    target.create_if_missing(parsed_df.select(*_LOADED_COLUMNS).schema)
    quarantine.create_if_missing(parsed_df.select(*REJECTED_COLUMNS).schema)

    def process_batch(batch_df: DataFrame, write_key: IdempotencyKey) -> None:
        folder = target.new_folder()
        result = validate_rows(
            batch_df, is_rejected(), folder, _LOADED_COLUMNS, REJECTED_COLUMNS
        )
        quarantine.append_once(result.rejected, write_key)
        target.append_once(result.accepted, write_key)

    return StreamJob(parsed_df, process_batch)
