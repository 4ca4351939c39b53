"""Token auditing and email address encryption and masking.

The default secrets are dummy values for the sample shop dataset. Pass your own for real data.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.columns import evaluate_once
from polyloom.functions.crypto import Keyring, pseudonym
from polyloom.functions.temporal import TimestampLike
from polyloom.functions.text import email_domain, find_emails, mask_emails
from polyloom.jobs.run import Run
from polyloom.jobs.shop import AS_OF, load, deduplicate_deliveries
from polyloom.operators.security import (
    audit_tokens,
    decrypt_column,
    encrypt_column,
    rotate_key,
)

SAMPLE_SIGNING_SECRET = "invented-signing-secret"
SAMPLE_SALT = "invented-salt:"
SAMPLE_KEYS = {
    version: hashlib.sha256(f"invented-key-{version}".encode()).digest()
    for version in (1, 2)
}
DENY_LIST_KEY = "jwt:denylist"


def token_audit(
    spark: SparkSession,
    data_dir: str,
    secret: str = SAMPLE_SIGNING_SECRET,
    as_of: TimestampLike = AS_OF,
) -> DataFrame:
    """Validate the structure, signature and expiry of each logged request's JWT and check it against the deny list."""
    logs = load(spark, data_dir, "app_logs").filter(F.col("auth_token").isNotNull())
    commands = load(spark, data_dir, "kv_commands")
    deny_list = commands.filter(
        (F.col("command") == "SADD") & (F.col("kv_key") == DENY_LIST_KEY)
    ).select("kv_field")
    return audit_tokens(
        deduplicate_deliveries(logs, "log_id", "auth_token"),
        "auth_token",
        secret.encode(),
        deny_list,
        as_of,
    )


def column_encryption_rotation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    keys: Keyring = SAMPLE_KEYS,
    salt: str = SAMPLE_SALT,
) -> DataFrame:
    """Store emails encrypted with the oldest key, rotate to the latest key, and decrypt them for verification."""
    run = Run(spark, "column_encryption_rotation", output)
    users = load(spark, data_dir, "user_profiles")
    emails = users.select(
        "user_id", "email", pseudonym("email", salt).alias("pseudonym")
    )
    table = run.table("emails")
    table.replace(encrypt_column(emails, "email", "user_id", keys, min(keys)))
    rotated_count = table.replace(rotate_key(table.read(), "user_id", keys, max(keys)))
    run.report(rotated_rows=rotated_count, retired_paths=table.remove_retired_files())
    decrypted = decrypt_column(table.read(), "decrypted_email", "user_id", keys)
    return decrypted.select(
        "user_id", "key_version", "ciphertext", "decrypted_email", "pseudonym"
    )


def email_address_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email addresses, their domains and the masked text for each log message containing an address."""
    messages = deduplicate_deliveries(
        load(spark, data_dir, "app_logs").filter(F.col("message").contains("@")),
        "log_id",
        "message",
    )
    matches = messages.withColumn(
        "addresses", evaluate_once(find_emails("message"))
    ).filter(F.size("addresses") > 0)
    domains = F.sort_array(
        F.array_distinct(F.transform("addresses", email_domain))
    ).alias("domains")
    return matches.select(
        "log_id", "addresses", domains, mask_emails("message").alias("masked_message")
    )
