"""Streaming jobs that join user-entered addresses to a static warehouse table.

An address may be redelivered at any time, so the state store retains every `addr_id`. Spark runs
stateful micro-batches without adaptive query execution. Each batch is therefore materialized first
and joined in the main session, where its size is known and skewed postal codes are split.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postalmill.functions.codes import typed_code
from postalmill.operators.joins import salted_join
from postalmill.plans.addresses import get_unambiguous_values_by_code
from postalmill.plans.pseudonyms import typed_street_token
from postalmill.sources.batches import materialize, write_batch
from postalmill.sources.folders import Folder, temporary_folder
from postalmill.sources.tables import IdempotencyKey, Table
from postalmill.streaming.rolling import MergeOnReadTable
from postalmill.streaming.runner import StreamJob

_PSEUDONYMIZED_ADDRESS_SCHEMA = "addr_id bigint, entered_at timestamp_ntz, codigo string, cod_cidade bigint, rua_hash string"


def pseudonymize(
    addresses_df: DataFrame, warehouse_df: DataFrame, salt: str, output: Table
) -> StreamJob:
    """Build a job that appends deduplicated addresses with city added and street tokenized."""
    cities_df = materialize(
        get_unambiguous_values_by_code(warehouse_df, ["cod_cidade"]).drop("n_matches")
    ).read()
    tokenized_df = (
        addresses_df.select(
            "addr_id", "entered_at", typed_code("cep").alias("codigo"), "rua"
        )
        .dropDuplicates(["addr_id"])
        .select("addr_id", "entered_at", "codigo", typed_street_token(salt))
    )
    schema = StructType.fromDDL(_PSEUDONYMIZED_ADDRESS_SCHEMA)
    output.create_if_missing(schema)

    def process_batch(batch_df: DataFrame, write_key: IdempotencyKey) -> None:
        with temporary_folder(output.spark, "addresses") as scratch:
            incoming_df = write_batch(batch_df, scratch).read()
            enriched_df = salted_join(
                incoming_df, _filter_to_batch_codes(incoming_df, cities_df), ["codigo"]
            )
            output.append_once(enriched_df.select(*schema.names), write_key)

    return StreamJob(tokenized_df, process_batch)


def watch_list_table(folder: Folder) -> MergeOnReadTable:
    """Return the table of postal codes found in addresses but missing from the warehouse."""
    return MergeOnReadTable(Table(folder), _aggregate_code_occurrences)


def watch_unknown_codes(
    addresses_df: DataFrame, warehouse_df: DataFrame, watch_list: MergeOnReadTable
) -> StreamJob:
    """Build a job that updates a `watch_list_table` with counts and first and last seen times."""
    known_codes_df = materialize(
        warehouse_df.select("codigo").dropna().distinct()
    ).read()
    occurrences_df = addresses_df.select(
        "addr_id",
        typed_code("cep").alias("codigo"),
        F.lit(1).alias("n_addresses"),
        F.col("entered_at").alias("first_seen"),
        F.col("entered_at").alias("last_seen"),
    ).where(F.col("codigo").isNotNull())

    def process_batch(batch_df: DataFrame, write_key: IdempotencyKey) -> None:
        with temporary_folder(warehouse_df.sparkSession, "codes") as scratch:
            stats_df = write_batch(
                _aggregate_code_occurrences(batch_df), scratch
            ).read()
            watch_list.upsert(
                stats_df.join(
                    _filter_to_batch_codes(stats_df, known_codes_df), "codigo", "anti"
                ),
                write_key,
            )

    watch_list.table.create_if_missing(
        _aggregate_code_occurrences(occurrences_df).schema
    )
    return StreamJob(occurrences_df.dropDuplicates(["addr_id"]), process_batch)


def _filter_to_batch_codes(batch_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Semi-join a per-code lookup to the batch. A small batch is broadcast, avoiding a shuffle."""
    return lookup_df.join(batch_df.select("codigo").distinct(), "codigo", "semi")


def _aggregate_code_occurrences(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("codigo").agg(
        F.sum("n_addresses").alias("n_addresses"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
