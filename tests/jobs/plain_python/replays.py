"""Plain Python reference implementations of the order-dependent jobs, replaying commands sequentially."""

from collections import Counter, defaultdict, deque
from datetime import timedelta

from tests.support.compare import utc
from tests.support.shops import read_table

NOW = utc("2025-02-01")
PRODUCT_VALUE_COLUMNS = ("product_name", "category", "price", "stock", "reviews_count")


def _read_deduplicated_log(shop, table):
    return [
        row
        for _, row in sorted(
            {row["seq"]: row for row in read_table(shop, table)}.items()
        )
    ]


def apply_product_writes(shop):
    """Apply the write log to the product snapshot and return the final rows and write counts by outcome."""
    snapshot = read_table(shop, "products")
    products = {
        row["product_id"]: {name: row.get(name) for name in PRODUCT_VALUE_COLUMNS}
        for row in snapshot
    }
    last_seq = {}
    counts = Counter(inserted=0, matched=0, modified=0, deleted=0, upserted=0)
    for write in _read_deduplicated_log(shop, "product_writes"):
        key = write["product_id"]
        op = write["op"]
        set_fields = (
            (write["set_fields"] or []) if op == "update" else PRODUCT_VALUE_COLUMNS
        )
        new_values = {
            name: write[name] for name in PRODUCT_VALUE_COLUMNS if name in set_fields
        }
        if key in products and op == "delete":
            counts.update(deleted=1)
            del products[key]
        elif key in products and op in ("update", "replace"):
            counts.update(
                matched=1, modified=int(products[key] | new_values != products[key])
            )
            products[key] = products[key] | new_values
            last_seq[key] = write["seq"]
        elif key not in products and (
            op == "insert" or (op in ("update", "replace") and write["upsert"])
        ):
            counts["inserted" if op == "insert" else "upserted"] += 1
            products[key] = dict.fromkeys(PRODUCT_VALUE_COLUMNS) | new_values
            last_seq[key] = write["seq"]
    return [
        (key, *values.values(), last_seq.get(key)) for key, values in products.items()
    ], dict(counts)


def product_bulk_write(shop):
    return apply_product_writes(shop)[0]


def order_stock_reservation(shop):
    stock = {
        row["product_id"]: row["stock"] or 0 for row in read_table(shop, "products")
    }
    pending_orders = (
        row for row in read_table(shop, "shop_orders") if row["status"] == "pending"
    )
    for order in sorted(
        pending_orders, key=lambda row: (row["order_time"], row["order_id"])
    ):
        product_id = order["product_id"]
        quantity = order["quantity"]
        if product_id not in stock:
            outcome = "unknown_product"
        elif quantity is None or quantity <= 0:
            outcome = "bad_quantity"
        elif quantity > stock[product_id]:
            outcome = "out_of_stock"
        else:
            outcome = "reserved"
            stock[product_id] -= quantity
        yield order["order_id"], product_id, quantity, outcome, stock.get(product_id)


def kv_live_values(shop):
    store = {}
    for row in (
        row for row in _read_deduplicated_log(shop, "kv_commands") if row["ts"] <= NOW
    ):
        key = row["kv_key"]
        expiry = (
            None
            if row["ttl_sec"] is None
            else row["ts"] + timedelta(seconds=row["ttl_sec"])
        )
        is_live = key in store and (store[key][1] is None or row["ts"] < store[key][1])
        if row["command"] == "DEL":
            store.pop(key, None)
        elif row["command"] == "SET" and row["val"] is not None:
            store[key] = row["val"], expiry
        elif row["command"] == "EXPIRE" and expiry and is_live:
            store[key] = store[key][0], expiry
    live = (
        (key, value, expiry)
        for key, (value, expiry) in store.items()
        if expiry is None or expiry > NOW
    )
    return [
        (key, value, expiry, expiry and (expiry - NOW) // timedelta(seconds=1))
        for key, value, expiry in live
    ]


def kv_conditional_writes(shop):
    store = {}
    for row in _read_deduplicated_log(shop, "kv_commands"):
        key = row["kv_key"]
        command = row["command"]
        conditions = {
            "SETNX": key not in store,
            "SETXX": key in store,
            "CAS": store.get(key, 0) == row["expected"],
        }
        applied = conditions.get(command, command == "SET") and row["val"] is not None
        if applied:
            store[key] = row["val"]
        if command == "DEL":
            store.pop(key, None)
        if command in conditions:
            yield row["seq"], key, command, applied, store.get(key)


def kv_queue_state(shop):
    queues = defaultdict(deque)
    for row in _read_deduplicated_log(shop, "kv_commands"):
        queue = queues[row["kv_key"]]
        command = row["command"]
        if command in ("LPUSH", "RPUSH") and row["val"] is not None:
            (queue.appendleft if command == "LPUSH" else queue.append)(
                (row["val"], row["seq"])
            )
        elif command in ("LPOP", "RPOP", "DEL") and queue:
            {"LPOP": queue.popleft, "RPOP": queue.pop, "DEL": queue.clear}[command]()
    return [
        (key, index, *item, len(queue))
        for key, queue in queues.items()
        for index, item in enumerate(queue)
    ]
