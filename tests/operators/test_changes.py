"""Test upserts, bulk writes and order-dependent state, including hot keys that must be split into slices."""

import random

import pytest
from pyspark.sql import functions as F

from polyloom.operators import keyvalue
from polyloom.operators.changes import upsert, version_states
from tests.jobs.expected import JOBS, assert_expected_result
from tests.support.compare import assert_same_rows, utc
from tests.support.shops import write_shop_dataset


@pytest.mark.parametrize(
    ("options", "first", "third"),
    [
        ({}, (1, "new", None, True), True),
        ({"update": ["name"]}, (1, "new", 1, True), True),
        ({"update": []}, (1, "old", 1, False), True),
        ({"insert": False}, (1, "new", None, True), False),
    ],
)
def test_upsert_modes(frame, options, first, third):
    schema = "key int, name string, stock int"
    target = frame(schema, (1, "old", 1), (2, "kept", 2))
    changes = frame(schema, (1, "new", None), (3, "added", 3))
    expected = [first, (2, "kept", 2, False), *[(3, "added", 3, True)] * third]
    assert_same_rows(upsert(target, changes, ["key"], **options), expected)


def test_compare_and_set(frame):
    target = frame("key int, value string", (1, "a"), (2, "b"), (3, None))
    changes = frame(
        "key int, value string, expected string",
        (1, "x", "a"),
        (2, "x", "a"),
        (3, "x", None),
    )
    merged = upsert(
        target, changes, ["key"], only_if=F.col("old.value") == F.col("new.expected")
    )
    assert_same_rows(merged, [(1, "x", True), (2, "b", False), (3, None, False)])


def test_undelete_restores_deleted_but_not_destroyed_versions(frame):
    histories = [
        "write delete",
        "write delete undelete",
        "write destroy undelete",
        "destroy write",
        "delete",
    ]
    calls = [
        (version, *call)
        for version, history in enumerate(histories)
        for call in enumerate(history.split())
    ]
    states = version_states(
        frame("version int, seq int, call string", *calls), [], "version"
    )
    assert_same_rows(
        states, [(0, "deleted"), (1, "live"), (2, "destroyed"), (3, "live")]
    )


def test_negative_ranks_count_from_the_end(frame):
    scores = frame(
        "kv_key string, kv_field string, score double",
        ("k", "a", 2.0),
        ("k", "b", 1.0),
        ("k", "c", 2.0),
    )
    assert_same_rows(
        keyvalue.score_range(scores, -2, -1).select("kv_field", "rank"),
        [("a", 1), ("c", 2)],
    )


def command(seq, name, **fields):
    return {
        "seq": seq,
        "ts": utc("2025-01-31T23:59:59"),
        "command": name,
        "kv_key": "hot",
    } | fields


@pytest.mark.usefixtures("everything_is_hot")
class TestOneHugeKey:
    def check(self, spark, job, shop):
        assert_expected_result(job, shop, JOBS[job](spark, shop).toArrow())

    def test_compare_and_set_chain_without_reset(self, spark, tmp_path):
        chain = [
            command(n, "CAS", expected=str(n // 2), val=str(n // 2 + 1))
            for n in range(600)
        ]
        shop = write_shop_dataset(
            tmp_path, kv_commands=[command(-1, "SETNX", val="0"), *chain]
        )
        self.check(spark, "kv_conditional_writes", shop)

    def test_key_expires_midway_through_ttl_renewals(self, spark, tmp_path):
        renewals = [
            command(n, "EXPIRE", ttl_sec=0 if n == 300 else n + 1) for n in range(600)
        ]
        live_key_renewals = [
            row | {"seq": row["seq"] + 1000, "kv_key": "lives"}
            for row in renewals[301:]
        ]
        writes = [
            command(-1, "SET", val="v"),
            command(-2, "SET", val="v", kv_key="lives"),
        ]
        self.check(
            spark,
            "kv_live_values",
            write_shop_dataset(
                tmp_path, kv_commands=writes + renewals + live_key_renewals
            ),
        )

    @pytest.mark.parametrize("seed", range(3))
    def test_intermittently_empty_queue(self, spark, tmp_path, seed):
        rng = random.Random(seed)
        operations = ["LPUSH", "RPUSH", "LPOP", "RPOP"]
        names = rng.choices(operations, [4, 4, 5, 5], k=400) + rng.choices(
            operations, [5, 5, 4, 4], k=200
        )
        commands = [command(n, name, val=str(n % 5)) for n, name in enumerate(names)]
        self.check(
            spark, "kv_queue_state", write_shop_dataset(tmp_path, kv_commands=commands)
        )

    def test_stock_runs_out_midway_through_orders(self, spark, tmp_path):
        order = {"order_time": utc("2025-01-01"), "product_id": 1, "status": "pending"}
        orders = [
            order | {"order_id": n, "quantity": 1 + n * 37 % 90} for n in range(600)
        ]
        shop = write_shop_dataset(
            tmp_path, shop_orders=orders, products=[{"product_id": 1, "stock": 14_000}]
        )
        self.check(spark, "order_stock_reservation", shop)

    def test_all_bulk_write_operations_on_hot_product(self, spark, tmp_path):
        rng = random.Random(2)
        writes = [
            {
                "seq": n,
                "op": rng.choice(
                    [
                        "insert",
                        "update",
                        "update",
                        "update",
                        "replace",
                        "delete",
                        "unknown",
                    ]
                ),
                "product_id": max(rng.randint(-40, 40), 0),
                "upsert": rng.choice([True, False, None]),
                "set_fields": rng.choice(
                    [None, [], ["stock"], ["category", "unknown", None]]
                ),
                "stock": rng.choice([None, n]),
                "category": rng.choice([None, str(n)]),
            }
            for n in range(600)
        ]
        products = [
            {"product_id": key, "product_name": "base", "stock": -1}
            for key in range(0, 50, 2)
        ]
        self.check(
            spark,
            "product_bulk_write",
            write_shop_dataset(tmp_path, product_writes=writes, products=products),
        )
