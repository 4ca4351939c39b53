"""Plain Python reference implementations of the jobs that encode, decode or store individual records."""

import base64
import hashlib
import hmac
import json
import re
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import date

from tests.support.compare import utc
from tests.support.shops import read_table


def _decode_token_segment(text):
    try:
        value = json.loads(base64.urlsafe_b64decode(text + "=="))
    except ValueError:
        return None
    return (
        value
        if isinstance(value, dict) and re.fullmatch(r"[A-Za-z0-9_-]*", text)
        else None
    )


def token_audit(shop):
    commands = read_table(shop, "kv_commands")
    denylist = {
        row["kv_field"]
        for row in commands
        if (row["command"], row["kv_key"]) == ("SADD", "jwt:denylist")
    }
    tokens = {
        row["log_id"]: row["auth_token"]
        for row in read_table(shop, "app_logs")
        if row["auth_token"] is not None
    }
    for log_id, token in tokens.items():
        signing_input, _, signature = token.rpartition(".")
        segments = [
            _decode_token_segment(segment) for segment in signing_input.split(".")
        ]
        if len(segments) != 2 or None in segments:
            yield log_id, False, None, None, None, False, True, True
            continue
        header, claims = segments
        raw_fields = header.get("alg"), claims.get("sub"), claims.get("jti")
        fields = [value if isinstance(value, str) else None for value in raw_fields]
        # Dummy signing secret used by the sample shop.
        expected = base64.urlsafe_b64encode(
            hmac.digest(b"invented-signing-secret", signing_input.encode(), "sha256")
        )
        signature_ok = (
            fields[0] == "HS256" and expected.decode().rstrip("=") == signature
        )
        expired = (
            type(claims.get("exp")) in (int, float)
            and claims["exp"] < utc("2025-02-01").timestamp()
        )
        yield log_id, True, *fields, signature_ok, expired, fields[2] in denylist - {
            None
        }


def column_encryption_rotation(shop):
    for user in read_table(shop, "user_profiles"):
        # Dummy salt used by the sample shop.
        pseudonym = hashlib.sha256(
            f"invented-salt:{user['email']}".encode()
        ).hexdigest()
        yield user["user_id"], *(
            (None,) * 3 if user["email"] is None else (2, user["email"], pseudonym)
        )


def user_sync_publish(shop):
    columns = ("user_id", "username", "full_name", "email", "age", "tags")
    active_users = (
        user for user in read_table(shop, "user_profiles") if user["status"] == "active"
    )
    return [
        (f"user_{user['user_id']}", "user-sync", *map(user.get, columns))
        for user in active_users
    ]


def sensor_chunk_lifecycle(shop):
    rows_by_day = defaultdict(list)
    for row in read_table(shop, "sensor_data"):
        rows_by_day[row["ts"].date()].append(row)
    for day, rows in rows_by_day.items():
        if day >= date(2025, 1, 2):
            sensors = {row["sensor_id"] for row in rows} - {None}
            timestamps = [row["ts"] for row in rows]
            yield day, len(rows), len(sensors), min(timestamps), max(
                timestamps
            ), day <= date(2025, 1, 24)


def order_document_match(shop):
    def get(parent, name, *allowed_types):
        return (
            parent[name]
            if type(parent) is dict and type(parent.get(name)) in allowed_types
            else None
        )

    def project(parent, **field_types):
        return (
            tuple(get(parent, *field) for field in field_types.items())
            if type(parent) is dict
            else None
        )

    orders = {}
    for row in read_table(shop, "broker_messages"):
        with suppress(TypeError, ValueError):
            if (
                row["topic"] == "orders"
                and type(order := json.loads(row["payload"])) is dict
            ):
                orders[row["message_id"]] = order, get(order, "items", list)
    products = {
        key: {get(item, "product", str) for item in items or []} - {None}
        for key, (_, items) in orders.items()
    }
    counts = Counter(
        product for order_products in products.values() for product in order_products
    )
    top_products = set(
        sorted(counts, key=lambda product: (-counts[product], product))[:2]
    )
    for key, (order, items) in orders.items():
        amounts = [
            (get(item, "quantity", int) or 0, get(item, "price", int, float) or 0)
            for item in items or []
        ]
        query_matches = {
            "same_item": any(
                quantity >= 2 and price > 100 for quantity, price in amounts
            ),
            "three_items": len(amounts) == 3,
            "all_products": len(top_products & products[key]) == 2,
        }
        for name in filter(query_matches.get, query_matches):
            customer_info = project(order.get("customer"), name=str), project(
                order.get("shipping_address"), country=str
            )
            projected_items = [
                project(item, product=str, quantity=int) for item in items
            ]
            yield name, key, get(
                order, "order_id", str
            ), *customer_info, projected_items


def warehouse_table_lifecycle(shop):
    orders_schema = "order_id bigint, order_time timestamp, user_id bigint, total decimal(10,2), order_month int"
    tables = {
        "orders": (orders_schema, len(read_table(shop, "shop_orders"))),
        "orders_staging": (orders_schema, 0),
        "users": (
            "user_id bigint, username string, country string",
            len(read_table(shop, "user_profiles")),
        ),
    }
    for table, (schema, row_count) in tables.items():
        for position, (name, data_type) in enumerate(
            map(str.split, schema.split(", ")), 1
        ):
            yield table, name, position, data_type, (table, name) == (
                "orders",
                "order_month",
            ), row_count
