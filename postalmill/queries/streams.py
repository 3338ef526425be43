"""Streaming jobs. Each processes all available input files and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from postalmill.queries.workspace import PUBLIC_SALT, Workspace
from postalmill.schemas import ADDRESSES, FILE_LINES, STREET_CHANGES, WAREHOUSE
from postalmill.streaming import addresses, changes, lines
from postalmill.streaming.dimension import IncrementalDimension


def stream_load_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load delimited lines as files arrive, quarantining invalid lines."""
    ws = Workspace(spark, data_dir, work_dir)
    target = ws.table("loaded_lines")
    job = lines.load_lines(ws.feed(FILE_LINES), target, ws.quarantine("streamed_lines"))
    job.catch_up(ws.checkpoint("load_lines"))
    return target.read()


def stream_upsert_streets(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each changed street, handling late and duplicate events."""
    ws = Workspace(spark, data_dir, work_dir)
    target = changes.street_state_table(ws.folder / "street_states")
    quarantine = ws.quarantine("streamed_changes")
    job = changes.upsert_streets(ws.feed(STREET_CHANGES), target, quarantine)
    job.catch_up(ws.checkpoint("upsert_streets"))
    return target.read()


def stream_maintain_dimension(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update the dimension, including fallback rows, from the street change feed."""
    ws = Workspace(spark, data_dir, work_dir)
    dimension = IncrementalDimension(ws.sources(), ws.folder / "live_dimension")
    dimension.follow(ws.feed(STREET_CHANGES)).catch_up(
        ws.checkpoint("maintain_dimension")
    )
    return dimension.read()


def stream_daily_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count changes by operation type, along with late arrivals, per day and state."""
    ws = Workspace(spark, data_dir, work_dir)
    target = changes.daily_count_table(ws.folder / "daily_changes")
    job = changes.count_daily(ws.feed(STREET_CHANGES), target)
    job.catch_up(ws.checkpoint("daily_changes"))
    return target.read()


def stream_pseudonymize_addresses(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    salt: str = PUBLIC_SALT,
) -> DataFrame:
    """Write incoming addresses with their city, replacing the plaintext street with a token."""
    ws = Workspace(spark, data_dir, work_dir)
    target = ws.table("pseudonymous_addresses")
    job = addresses.pseudonymize(ws.feed(ADDRESSES), ws.read(WAREHOUSE), salt, target)
    job.catch_up(ws.checkpoint("pseudonymize_addresses"))
    return target.read()


def stream_unknown_codes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track address postal codes missing from the warehouse, which suggest a refresh is due."""
    ws = Workspace(spark, data_dir, work_dir)
    target = addresses.watch_list_table(ws.folder / "unknown_codes")
    job = addresses.watch_unknown_codes(ws.feed(ADDRESSES), ws.read(WAREHOUSE), target)
    job.catch_up(ws.checkpoint("unknown_codes"))
    return target.read()
