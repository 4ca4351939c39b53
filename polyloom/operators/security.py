"""JWT auditing and column-level encryption with key rotation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyloom.functions.columns import evaluate_once, null_as_false
from polyloom.functions.crypto import (
    Keyring,
    decrypt,
    encrypt,
    from_base64url,
    hmac_sha256,
    to_base64url,
)
from polyloom.functions.temporal import TimestampLike, moment
from polyloom.functions.text import utf8_text
from polyloom.functions.variants import get_number, get_string, parse_object
from polyloom.operators.relational import enrich


def audit_tokens(
    df: DataFrame,
    jwt_col: str,
    secret: bytes,
    denied_ids: DataFrame,
    as_of: TimestampLike,
) -> DataFrame:
    """Replace a JWT column with its decoded claims and validation flags.

    Only HS256 signatures are accepted, so a token cannot bypass verification with `alg: none`. Tokens without `exp`
    never expire. Malformed tokens are flagged as expired and denied. `denied_ids` is a single column of token ids.
    """
    parts = F.split(jwt_col, r"\.")
    header, claims = (
        parse_object(utf8_text(from_base64url(F.get(parts, i)))) for i in (0, 1)
    )
    decoded = df.withColumn(
        "_token",
        evaluate_once(F.struct(header.alias("header"), claims.alias("claims"))),
    )
    is_decodable = (
        (F.array_size(parts) == 3)
        & F.col("_token.header").isNotNull()
        & F.col("_token.claims").isNotNull()
    )
    algorithm = get_string("_token.header", "$.alg")
    signature_matches = F.get(parts, 2) == to_base64url(
        hmac_sha256(F.substring_index(jwt_col, ".", 2), secret)
    )
    is_expired = get_number("_token.claims", "$.exp") < moment(as_of).timestamp()
    audited = decoded.withColumn(
        "_token", F.when(is_decodable, F.col("_token"))
    ).select(
        *(name for name in df.columns if name != jwt_col),
        F.col("_token").isNotNull().alias("decodable"),
        algorithm.alias("algorithm"),
        get_string("_token.claims", "$.sub").alias("subject"),
        get_string("_token.claims", "$.jti").alias("token_id"),
        null_as_false((algorithm == "HS256") & signature_matches).alias("signature_ok"),
        (F.col("_token").isNull() | null_as_false(is_expired)).alias("expired"),
    )
    flagged = enrich(
        audited,
        denied_ids.toDF("token_id").distinct().withColumn("denied", F.lit(True)),
        ["token_id"],
    )
    return flagged.withColumn(
        "denied", null_as_false(F.col("denied")) | ~F.col("decodable")
    )


def encrypt_column(
    df: DataFrame, column: str, context_col: str, keys: Keyring, version: int
) -> DataFrame:
    """Replace a text column with `key_version` and `ciphertext`, binding the ciphertext to the row's `context_col`."""
    encrypted_cols = {
        "key_version": F.when(F.col(column).isNotNull(), version),
        "ciphertext": encrypt(column, keys[version], context_col),
    }
    return df.withColumns(encrypted_cols).drop(column)


def decrypt_column(
    df: DataFrame, column: str, context_col: str, keys: Keyring
) -> DataFrame:
    """Decrypt `ciphertext` into `column`. Rows may use different key versions."""
    return df.withColumn(
        column, decrypt("ciphertext", keys, "key_version", context_col)
    )


def rotate_key(
    df: DataFrame, context_col: str, keys: Keyring, version: int
) -> DataFrame:
    """Re-encrypt every `ciphertext` with key `version`. The plaintext exists only within the expression."""
    return encrypt_column(
        decrypt_column(df, "_plain", context_col, keys),
        "_plain",
        context_col,
        keys,
        version,
    )
