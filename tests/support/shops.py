"""Helpers for reading shop datasets without Spark, writing small test datasets and generating edge-case data."""

import math
import random
from datetime import timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from polyloom.jobs.shop import SCHEMAS
from polyloom.sources.records import to_struct_type
from tests.support.compare import utc

NON_NULLABLE_COLUMNS = {
    "user_profiles": "user_id username",
    "products": "product_id product_name",
    "product_writes": "seq ts op product_id",
    "shop_orders": "order_id order_time",
    "web_events": "event_id event_time event_type",
    "app_logs": "log_id ts received_at log_level service hostname",
    "sensor_data": "reading_id ts received_at",
    "metric_samples": "sample_id ts metric_name tags op",
    "graph_edges": "edge_id rel_type src_label src_id dst_label dst_id",
    "kv_commands": "seq ts command kv_key",
    "broker_messages": "message_id ts topic",
    "stored_objects": "version_id bucket_name object_key last_modified size_bytes is_delete_marker",
    "secret_calls": "seq ts op secret_path",
    "directory_groups": "group_id group_name",
    "documents": "doc_id",
    "pages": "page_id",
    "embeddings": "vec_id",
}
AT_LEAST_ONCE_TABLES = (
    "product_writes",
    "web_events",
    "app_logs",
    "kv_commands",
    "broker_messages",
    "secret_calls",
)
SKEWED_COLUMNS = {
    "user_profiles": "email address dn",
    "products": "product_name price",
    "product_writes": "product_id",
    "shop_orders": "user_id product_id order_time",
    "web_events": "user_id page_url",
    "sensor_data": "sensor_id",
    "metric_samples": "tags",
    "secret_calls": "secret_path ts",
}
# Synthetic values chosen to exercise edge cases.
EDGE_CASE_STRINGS = [
    "",
    " ",
    " a ",
    'say "hi", twice',
    "l\nf",
    "cr\r\nlf",
    "c\rr",
    "back\\",
    "NA",
    "#é軽😀",
    "{name}",
]
EDGE_CASE_JSON = [
    "",
    "null",
    "[]",
    "{}",
    '{"a": 1} trailing',
    '"text"',
    ' {"order_id": "SO-1", "total": 1.005} ',
]
EDGE_CASE_VALUES = {
    **dict.fromkeys(
        "full_name country category referrer search_text session_id endpoint payment_method site".split(),
        EDGE_CASE_STRINGS,
    ),
    **dict.fromkeys(["extra", "specs", "payload"], EDGE_CASE_JSON),
    **dict.fromkeys(
        ["temperature", "humidity", "latitude", "score"],
        [math.nan, math.inf, -math.inf, 0.0],
    ),
    "email": [
        "",
        " a@example.test ",
        "A <a@example.test>",
        "<> a@example.test",
        "a@example.test\n",
        "é@example.test",
    ],
    "dn": [
        "",
        ",",
        " ",
        "dc=test",
        r"cn=a\, b , OU=sales,ou=people,dc=example,dc=test",
    ],
    "description": [
        "",
        "?!",
        "KEYBOARD keyboards\nlaptop_laptop ékeyboard",
        "laptop " * 3000,
    ],
    "message": ["@", "a@b.cc.d@e.ff", "x" * 5000 + "@", "A@B.CC\na@b.cc, a@b.c"],
    "auth_token": ["..", "e30.e30.", "e30=.e30.x", "W10.e30.x", "e30.bnVsbA.x"],
    "msg_key": EDGE_CASE_STRINGS,
    "headers": [[], [("level", None)], [("Level", "error")]],
    "prefs": [[], [("legacy", None), ("newsletter", None)]],
    "age": [-1, 17, 18, 25, 40, 2**31 - 1],
    "duration_ms": [-1, 0, 5, 10_000, 10_001, 2**31 - 1],
    "duration_sec": [0, 2**31 - 1],
    "total": [Decimal("-0.01"), Decimal("99999999.99")],
    "quantity": [0, -1, 1000],
    "stock": [0, -5, 3],
    "embedding": [[], [0.0] * 64, [1.0, 2.0], [math.nan] * 64, [None] + [1.0] * 63],
}


@cache
def read_table(folder, name):
    """Return the rows of a table as dicts."""
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def append_parquet_file(folder, name, rows):
    """Append dict rows to a table as one Parquet file. Missing columns are written as null."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(to_struct_type(SCHEMAS[name]))
    )
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_shop_dataset(folder, **tables):
    """Write the given tables, create the remaining shop tables empty, and return the folder path."""
    for name in SCHEMAS:
        append_parquet_file(folder, name, tables.get(name, []))
    return str(folder)


def run_duckdb(folder, sql):
    """Run a DuckDB query over the tables in a folder and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            if path.stem in sql:
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(sql).to_arrow_table()


def write_edge_case_dataset(source_dir, folder, seed=7):
    """Write a shuffled copy of a shop dataset with nulls, hot keys, hubs, ties, duplicates and edge-case values."""
    rng = random.Random(seed)
    for name in SCHEMAS:
        rows = [
            dict(row)
            for row in {
                next(iter(row.values())): row for row in read_table(source_dir, name)
            }.values()
        ]
        _inject_key_skew(name, rows, rng)
        for row in rows:
            for column in sorted(row.keys() - NON_NULLABLE_COLUMNS[name].split()):
                if rng.random() < 0.08:
                    row[column] = None
                elif column in EDGE_CASE_VALUES and rng.random() < 0.15:
                    row[column] = rng.choice(EDGE_CASE_VALUES[column])
        if name in AT_LEAST_ONCE_TABLES:
            rows += rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
        append_parquet_file(folder, name, rows[::2])
        append_parquet_file(folder, name, rows[1::2])
    return str(folder)


def _inject_key_skew(name, rows, rng):
    """Assign one hot key to a third of the rows and artificially increase collisions among the rest."""
    for column in SKEWED_COLUMNS.get(name, "").split():
        hot_key = next(row[column] for row in rows if row[column] is not None)
        for row in rng.sample(rows, len(rows) // 3):
            row[column] = hot_key
    hubs_by_rel_type = {}
    for row in rows:
        if name == "graph_edges":
            hub = hubs_by_rel_type.setdefault(row["rel_type"], dict(row))
            row.update(
                {
                    id_col: hub[id_col]
                    for id_col, rate in (("dst_id", 0.33), ("src_id", 0.15))
                    if rng.random() < rate
                }
            )
            row.update(
                {
                    column: ""
                    for column in ("rel_type", "dst_label")
                    if rng.random() < 0.02
                }
            )
        elif name == "kv_commands":
            row["kv_key"] = rng.choice(
                ["hot", "hot", "Hot", "user:1", "user:01", row["kv_key"]]
            )
            if row["command"] == "DEL" and rng.random() < 0.6:
                row["command"] = "EXPIRE"
            row.update(
                {
                    column: rng.choice(["", "a", "b"])
                    for column in ("kv_field", "val", "expected")
                }
            )
            row["ts"] = utc("2025-02-01") + timedelta(seconds=rng.randint(-30, 2))
            row["ttl_sec"] = rng.choice([0, 5, 20, 40, 60])
        elif name == "metric_samples" and rng.random() < 0.3:
            row["ts"] = row["ts"].replace(second=0, microsecond=0)
            row["tags"] = rng.choice(
                [row["tags"][::-1], row["tags"][1:], [*row["tags"], ("spare", None)]]
            )
        elif name == "broker_messages" and rng.random() < 0.15:
            row["topic"] = rng.choice(
                [
                    "",
                    "/",
                    "home/",
                    "alerts/",
                    "devices//heartbeat",
                    "events.",
                    ".critical",
                ]
            )
        elif name == "app_logs" and rng.random() < 0.1:
            row.update(
                user_id=1,
                log_level="ERROR",
                ts=utc("2025-01-30") + timedelta(minutes=30 * rng.randint(0, 150)),
            )
        elif name == "web_events":
            row["user_id"] = rng.choice([1, *[row["user_id"]] * 9])
            row["event_time"] = utc("2025-01-30") + timedelta(
                minutes=30 * rng.randint(0, 150)
            )
        elif (
            name == "stored_objects"
            and row["bucket_name"] == "shared-files"
            and rng.random() < 0.4
        ):
            row["object_key"] = "notes/hot file.txt"
        elif (
            name == "stored_objects"
            and row["content"]
            and not row["object_key"].endswith((".html", ".tar"))
        ):
            row["content"] = row["content"][
                : rng.choice([None, None, None, rng.randrange(len(row["content"]))])
            ]
