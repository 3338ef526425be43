"""Pseudonymization queries that replace plaintext with keyed tokens."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postalmill.plans import pseudonyms
from postalmill.queries.workspace import NEXT_PUBLIC_SALT, PUBLIC_SALT, Workspace
from postalmill.schemas import LARGE_USERS, STREET_CHANGES, STREETS, WAREHOUSE


def pseudonymize_columns(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    salt: str = PUBLIC_SALT,
) -> DataFrame:
    """Replace the names and addresses of large users with tokens usable as join keys."""
    ws = Workspace(spark, data_dir, work_dir)
    token_columns = {"gru_no": "name_token", "gru_endereco": "address_token"}
    large_users_df = ws.read(LARGE_USERS).select("gru_nu", "cep", *token_columns)
    return pseudonyms.pseudonymize(large_users_df, token_columns, salt)


def extend_token_lookup(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    salt: str = PUBLIC_SALT,
) -> DataFrame:
    """Populate a street-to-token lookup, then append only new values from the change feed."""
    ws = Workspace(spark, data_dir, work_dir)
    lookup = ws.table("token_lookup")
    for table in (STREETS, STREET_CHANGES):
        pseudonyms.extend_lookup(
            ws.read(table), salt, lookup, is_new=F.lit(table != STREETS)
        )
    return lookup.read()


def rotate_salt(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    salt: str = NEXT_PUBLIC_SALT,
) -> DataFrame:
    """Regenerate warehouse tokens with a new salt and write an old-to-new token crosswalk."""
    ws = Workspace(spark, data_dir, work_dir)
    return pseudonyms.rotate_salt(
        ws.copy_of(WAREHOUSE), salt, ws.table("token_crosswalk")
    )
