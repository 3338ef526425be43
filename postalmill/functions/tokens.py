"""Keyed tokens for pseudonymizing plaintext."""

import hashlib
from binascii import b2a_base64

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from postalmill.functions.text import Text, empty_to_null

# Token format. Changing any of these values breaks joins with previously stored tokens.
HASH_ALGORITHM = "sha1"
SALT_ENCODING = "utf-16-le"
ITERATIONS = 4
KEY_BYTES = 16
TOKEN_LENGTH = 20


def derive_token(text: Text, salt: str) -> Column:
    """Derive a 20-character PBKDF2 token, or null for null or empty input.

    Tokens are deterministic for a given salt, so they can be used as join keys. Four iterations
    provide only pseudonymization: anyone with the salt can run a cheap dictionary attack.

    Values are deduplicated per Arrow batch before hashing. This avoids rehashing frequent values
    without the two shuffles of a global `distinct` and join. The salt is captured in the UDF's
    closure, so it never appears in a query plan.
    """
    if not salt:
        raise ValueError("tokens need a non-empty salt")
    salt_bytes = salt.encode(SALT_ENCODING)

    @F.arrow_udf("string")
    def keyed_token(texts: pa.Array) -> pa.Array:
        dict_encoded = texts.cast(pa.large_binary()).dictionary_encode()
        keys = (
            hashlib.pbkdf2_hmac(
                HASH_ALGORITHM, text_bytes, salt_bytes, ITERATIONS, KEY_BYTES
            )
            for text_bytes in dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        tokens = pa.array([b2a_base64(key)[:TOKEN_LENGTH] for key in keys], pa.string())
        return tokens.take(dict_encoded.indices)

    return keyed_token(empty_to_null(text))


def is_token(text: Text) -> Column:
    """Check whether the text matches the token format."""
    return F.regexp_like(text, F.lit(rf"\A[A-Za-z0-9+/]{{{TOKEN_LENGTH}}}\z"))
