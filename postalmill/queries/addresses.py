"""Queries that enrich, validate and match user-entered addresses."""

from pyspark.sql import DataFrame, SparkSession

from postalmill.plans import addresses, dimension
from postalmill.queries.workspace import PUBLIC_SALT, Workspace
from postalmill.schemas import ADDRESSES, STREET_CHANGES, STREETS, WAREHOUSE


def enrich_addresses(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Enrich each address with the attributes of its postal code, without join fan-out."""
    ws = Workspace(spark, data_dir, work_dir)
    addresses_df = ws.read(ADDRESSES)
    return addresses.enrich(addresses_df, ws.read(WAREHOUSE))


def forward_former_codes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the current postal code for addresses whose entered code has been superseded."""
    ws = Workspace(spark, data_dir, work_dir)
    addresses_df = ws.read(ADDRESSES)
    changes_df = ws.read(STREET_CHANGES)
    return addresses.forward_codes(addresses_df, ws.read(STREETS), changes_df)


def check_codes_at_entry(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate each postal code as of its entry date to distinguish typos from retired codes."""
    ws = Workspace(spark, data_dir, work_dir)
    addresses_df = ws.read(ADDRESSES)
    changes_df = ws.read(STREET_CHANGES)
    return addresses.check_codes_at_entry(addresses_df, ws.sources(), changes_df)


def match_addresses_by_token(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    salt: str = PUBLIC_SALT,
) -> DataFrame:
    """Match addresses to the refreshed dimension by token, without sharing plaintext streets."""
    ws = Workspace(spark, data_dir, work_dir)
    tokens_df = addresses.address_tokens(ws.read(ADDRESSES), salt)
    # Duplicates do not affect the match, so skip the dimension's deduplication shuffle.
    candidates_df = dimension.sanitize_separators(
        dimension.build_candidates(ws.sources())
    )
    return addresses.match_by_token(
        tokens_df, addresses.dimension_tokens(candidates_df, salt)
    )


def suggest_codes_by_street(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Suggest replacements for missing or unknown postal codes by fuzzy matching street names."""
    ws = Workspace(spark, data_dir, work_dir)
    addresses_df = ws.read(ADDRESSES)
    return addresses.suggest_codes(addresses_df, ws.read(WAREHOUSE))
