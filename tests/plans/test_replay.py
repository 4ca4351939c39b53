"""Tests that replaying a key across slices matches a sequential replay and takes a fixed number of stages."""

import random
from datetime import timedelta

import pytest

from polyloom.plans import replay
from polyloom.session import session_settings
from tests.jobs.expected import JOBS, assert_expected_result
from tests.support.compare import utc
from tests.support.shops import write_shop_dataset

pytestmark = pytest.mark.usefixtures("everything_is_hot")


@pytest.mark.parametrize(("tasks", "values"), [(8, 6), (40, 150)])
def test_mostly_failing_compare_and_set_replays_in_single_pass(
    spark, tmp_path, monkeypatch, tasks, values
):
    rng = random.Random(values)
    payloads = [None, *map(str, range(values))]
    commands = [
        "SET",
        *rng.choices(
            ["CAS", "SETNX", "SETXX", "SET", "DEL"], [1000, 10, 1, 1, 1], k=8000
        ),
    ]
    command_log = [
        {
            "seq": seq,
            "kv_key": "hot",
            "command": command,
            "val": rng.choice(payloads),
            "expected": rng.choice(payloads),
        }
        for seq, command in enumerate(commands)
    ]
    shop = write_shop_dataset(tmp_path, kv_commands=command_log)
    replay_calls = []
    replay_slices = replay._replay_slices
    monkeypatch.setattr(
        replay,
        "_replay_slices",
        lambda *args: replay_calls.append(1) or replay_slices(*args),
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": tasks}):
        assert_expected_result(
            "kv_conditional_writes",
            shop,
            JOBS["kv_conditional_writes"](spark, shop).toArrow(),
        )
    assert len(replay_calls) == 1


def test_out_of_order_ttl_renewals_propagate_expiry_across_slices(spark, tmp_path):
    rng = random.Random(2)
    end_time = utc("2025-02-01")

    def make_command(seq):
        age_seconds = rng.randint(0, 400)
        ttl_seconds = (
            age_seconds + 1 + seq if rng.random() < 0.9 else rng.randint(-1, 1)
        )
        timing = {
            "ts": end_time - timedelta(seconds=age_seconds),
            "ttl_sec": ttl_seconds,
        }
        return {
            "seq": seq,
            "kv_key": str(seq % 12),
            "command": "SET" if seq < 12 else "EXPIRE",
            "val": "v",
            **timing,
        }

    shop = write_shop_dataset(tmp_path, kv_commands=map(make_command, range(2000)))
    with session_settings(spark, {"spark.sql.shuffle.partitions": 40}):
        live_values = JOBS["kv_live_values"](spark, shop).toArrow()
    assert live_values.num_rows
    assert_expected_result("kv_live_values", shop, live_values)


def test_smaller_orders_are_reserved_after_stock_shortage_in_any_slice(spark, tmp_path):
    rng = random.Random(3)
    products = [
        {"product_id": product_id, "stock": stock}
        for product_id, stock in enumerate([-5, 700, 250_000, 10**9])
    ]
    quantities = rng.choices(
        [None, -1, 1, 2, 400, 1000], [20, 20, 5, 5, 200, 200], k=5000
    )
    orders = [
        {
            "order_id": n,
            "order_time": utc("2025-01-01"),
            "product_id": n % 4,
            "quantity": quantity,
            "status": "pending",
        }
        for n, quantity in enumerate(quantities)
    ]
    shop = write_shop_dataset(tmp_path, products=products, shop_orders=orders)
    assert_expected_result(
        "order_stock_reservation",
        shop,
        JOBS["order_stock_reservation"](spark, shop).toArrow(),
    )
