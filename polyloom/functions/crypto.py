"""Digests, message authentication and versioned column encryption.

Keys and salts enter a query as data, not as literals, so they appear in no plan, and so in no event log or web page.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.columns import ColumnOrName, as_column
from polyloom.functions.text import is_full_match
from polyloom.sources.records import from_records

Keyring = Mapping[int, bytes]

_SHA256_BLOCK_BYTES = 64


def concealed(secret: bytes) -> Column:
    """A constant whose value the query plan does not show."""
    return from_records(SparkSession.active(), [(secret,)], "concealed binary").scalar()


def pseudonym(value: ColumnOrName, salt: str) -> Column:
    """Hex SHA-256 of the salt followed by the value: equal values stay joinable, nulls stay null."""
    return F.sha2(
        F.concat(
            concealed(salt.encode()).cast("string"), as_column(value).cast("string")
        ),
        256,
    )


def hmac_sha256(message: ColumnOrName, secret: bytes) -> Column:
    """HMAC-SHA-256 (RFC 2104), composed of two built-in digests."""
    key = (
        hashlib.sha256(secret).digest() if len(secret) > _SHA256_BLOCK_BYTES else secret
    )
    key = key.ljust(_SHA256_BLOCK_BYTES, b"\0")

    def digest(pad: int, body: Column) -> Column:
        return F.unhex(
            F.sha2(F.concat(concealed(bytes(byte ^ pad for byte in key)), body), 256)
        )

    return digest(0x5C, digest(0x36, as_column(message).cast("binary")))


def to_base64url(content: ColumnOrName) -> Column:
    """Bytes in unpadded base64url."""
    return F.translate(F.base64(content), "+/=\r\n", "-_")


def from_base64url(text: ColumnOrName) -> Column:
    """The bytes of unpadded base64url; null for any other text."""
    well_formed = is_full_match(text, "[A-Za-z0-9_-]*") & (F.length(text) % 4 != 1)
    return F.when(well_formed, F.unbase64(F.translate(text, "-_", "+/")))


def encrypt(text: ColumnOrName, key: bytes, context: ColumnOrName) -> Column:
    """AES-GCM as a random 12-byte nonce, the encrypted bytes and the tag.

    `context` is authenticated, so a value copied to a row with another context no longer decrypts.
    """
    return F.aes_encrypt(
        as_column(text),
        concealed(key),
        F.lit("GCM"),
        aad=as_column(context).cast("string"),
    )


def decrypt(
    ciphertext: ColumnOrName,
    keys: Keyring,
    version: ColumnOrName,
    context: ColumnOrName,
) -> Column:
    """The text of a ciphertext under the key of its version. An unknown version or a bad tag fails the job."""
    ciphertext = as_column(ciphertext)
    version = as_column(version)
    keyring = F.map_from_arrays(
        F.lit(list(keys)), F.array(*map(concealed, keys.values()))
    )
    key = F.coalesce(
        keyring[version],
        F.raise_error(F.format_string("no key for version %s", version)),
    )
    plain = F.aes_decrypt(
        ciphertext, key, F.lit("GCM"), aad=as_column(context).cast("string")
    )
    return F.when(ciphertext.isNotNull(), plain.cast("string"))
