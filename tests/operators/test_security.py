"""Test token audits and column encryption. All tokens and keys are synthetic test data."""

import base64
import hmac
import json

import pytest
from pyspark.sql import functions as F

from polyloom.functions.crypto import hmac_sha256, pseudonym
from polyloom.operators.security import (
    audit_tokens,
    decrypt_column,
    encrypt_column,
    rotate_key,
)
from tests.support.compare import assert_same_rows

SECRET = b"made-up secret"
KEYS = {1: b"1" * 32, 2: b"2" * 32}


def encode_base64url(content):
    return base64.urlsafe_b64encode(content).decode().rstrip("=")


def token(claims, algorithm="HS256", secret=SECRET):
    signing_input = ".".join(
        encode_base64url(json.dumps(part).encode())
        for part in ({"alg": algorithm}, claims)
    )
    return f"{signing_input}.{encode_base64url(hmac.digest(secret, signing_input.encode(), 'sha256'))}"


@pytest.mark.parametrize("secret", [b"", b"k" * 64, b"k" * 65])
def test_hmac_matches_standard_library(evaluate, secret):
    assert evaluate(hmac_sha256("x", secret), ["é", None]) == [
        hmac.digest(secret, "é".encode(), "sha256"),
        None,
    ]


def test_audit_tokens_flags_malformed_forged_expired_and_denied_tokens(frame):
    undecodable = (False, False, True, True)
    expected_flags = {
        token({"exp": 100, "sub": "???>>>"}): (True, True, False, False),
        token({"exp": 99.5, "jti": "stolen"}): (True, True, True, True),
        token({"exp": "1"}, secret=b"forged"): (True, False, False, False),
        token({}, algorithm="none"): (True, False, False, False),
        token({}) + "=": (True, False, False, False),
        token({}) + ".extra": undecodable,
        token([]): undecodable,
        "é.é.é": undecodable,
        "": undecodable,
    }
    tokens = frame("token string", *zip(expected_flags)).withColumn(
        "text", F.col("token")
    )
    audited = audit_tokens(
        tokens,
        "token",
        SECRET,
        frame("id string", ("stolen",), (None,)),
        "1970-01-01T00:01:40",
    )
    actual = audited.select("text", "decodable", "signature_ok", "expired", "denied")
    assert_same_rows(actual, [(text, *flags) for text, flags in expected_flags.items()])


def test_decryption_after_rotation_requires_new_key_and_original_row_id(frame):
    df = frame("id int, email string", (1, "é@example.test"), (2, ""), (3, None))
    rotated = rotate_key(encrypt_column(df, "email", "id", KEYS, 1), "id", KEYS, 2)
    assert_same_rows(
        decrypt_column(rotated, "email", "id", {2: KEYS[2]}).select("id", "email"), df
    )
    with pytest.raises(Exception, match="no key for version 2"):
        decrypt_column(rotated, "email", "id", {1: KEYS[1]}).collect()
    with pytest.raises(Exception, match="AES_CRYPTO_ERROR"):
        decrypt_column(
            rotated.withColumn("id", F.col("id") + 1), "email", "id", KEYS
        ).collect()


def test_query_plans_do_not_leak_keys_or_salts(spark):
    df = spark.range(3).selectExpr("id", "string(id) AS email")
    digests = {
        "signed": hmac_sha256("email", SECRET),
        "alias": pseudonym("email", SECRET.decode()),
    }
    rotated = rotate_key(
        encrypt_column(df.withColumns(digests), "email", "id", KEYS, 1), "id", KEYS, 2
    )
    rotated.collect()
    plans = rotated._jdf.queryExecution().toString().lower()
    for secret in (*KEYS.values(), SECRET, bytes(byte ^ 0x36 for byte in SECRET)):
        assert secret.hex() not in plans and secret.decode().lower() not in plans
