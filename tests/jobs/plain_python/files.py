"""Plain Python reference implementations of the file jobs, processing files sequentially."""

import bz2
import csv
import gzip
import hashlib
import html
import io
import json
import lzma
import re
import statistics
import tarfile
import zipfile
from collections import defaultdict
from contextlib import suppress
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import count, pairwise
from urllib.parse import urljoin
from xml.etree import ElementTree

from tests.support.compare import utc
from tests.support.shops import read_table

ARCHIVE_FORMAT_BY_EXTENSION = {
    "zip": "zip",
    "tar": "tar",
    "tgz": "tar.gz",
    "tbz2": "tar.bz2",
    "txz": "tar.xz",
}


def _read_objects(shop, *buckets):
    rows = [
        row
        for row in read_table(shop, "stored_objects")
        if row["bucket_name"] in buckets
    ]
    return sorted(rows, key=lambda row: row["version_id"])


def _files(shop, *buckets):
    return [row for row in _read_objects(shop, *buckets) if row["content"] is not None]


def _call_or_none(func, *args):
    with suppress(Exception):
        return func(*args)
    return None


def _group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups.items()


def _plain(row):
    codec = {"gz": gzip, "bz2": bz2, "xz": lzma}.get(row["object_key"].split(".")[-1])
    return codec.decompress(row["content"]) if codec else row["content"]


def _decode_text(row):
    return _call_or_none(lambda: _plain(row).decode("utf-8-sig")) or ""


def _round_to_cents(number):
    return Decimal(str(number)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def _parse_date(text):
    return datetime.strptime(text, "%Y-%m-%d").date()


def _parse_timestamp(text):
    return datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=UTC)


def _none_if_wrong_type(value, *allowed_types):
    return value if type(value) in allowed_types else None


def _read_csv_records(shop, bucket, parsers):
    return [
        tuple(
            _call_or_none(parse, field) if field else None
            for parse, field in zip(parsers, fields, strict=True)
        )
        for row in _files(shop, bucket)
        for fields in list(csv.reader(io.StringIO(_decode_text(row), newline="")))[1:]
        if len(fields) == len(parsers)
    ]


def _read_sales(shop):
    return _read_csv_records(
        shop, "raw-sales", (int, _parse_date, int, str, int, _round_to_cents, str)
    )


def csv_filter_upload(shop):
    return [sale for sale in _read_sales(shop) if (sale[5] or 0) > 1000]


def csv_region_revenue_report(shop):
    regions = _group_by(csv_filter_upload(shop), lambda sale: sale[6])
    totals = [
        (region, len(sales), sum(sale[5] for sale in sales))
        for region, sales in regions
    ]
    totals.sort(key=lambda total: (-total[2], total[0] is None, total[0]))
    return [(*total, rank) for rank, total in enumerate(totals, 1)]


def raw_sales_customer_totals(shop):
    for customer, sales in _group_by(
        (sale for sale in _read_sales(shop) if None not in sale), lambda sale: sale[2]
    ):
        _, dates, _, _, quantities, revenues, _ = zip(*sales, strict=True)
        yield customer, len(sales), sum(quantities), sum(revenues), min(dates), max(
            dates
        )


def csv_customer_cleanup(shop):
    return [
        row[:2] + row[3:]
        for row in _read_csv_records(
            shop, "raw-customers", (int, str, str, int, str, _round_to_cents)
        )
    ]


def csv_country_revenue_summary(shop):
    def summarize(customers):
        amounts = [row[4] for row in customers if row[4] is not None]
        stddev = _call_or_none(statistics.stdev, list(map(float, amounts)))
        return (
            len(customers),
            sum(amounts) if amounts else None,
            _call_or_none(statistics.fmean, amounts),
            stddev,
        )

    over_30 = [row for row in csv_customer_cleanup(shop) if (row[2] or 0) > 30]
    countries = [
        (False, country, *summarize(rows))
        for country, rows in _group_by(over_30, lambda row: row[3])
    ]
    return [*countries, (True, None, *summarize(over_30))]


def sheet_rows(content, name):
    """Return each row of an XLSX sheet as a dict mapping column letters to text or numbers."""
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        parts = {entry: package.read(entry).decode() for entry in package.namelist()}
    rel_id = re.search(
        rf'<sheet name="{name}"[^>]* r:id="(\w+)"', parts["xl/workbook.xml"]
    )[1]
    target = re.search(
        rf'Id="{rel_id}"[^>]* Target="([^"]+)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        r"(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
    )

    def parse_cell(attributes, markup):
        text = html.unescape(re.sub(r"<[^>]*>", "", markup))
        if 't="s"' in attributes:
            return parse_cell("t=", shared_strings[int(text)])
        return text if "t=" in attributes else Decimal(text)

    return [
        {
            column: parse_cell(*cell)
            for column, *cell in re.findall(
                r'(?s)<c r="([A-Z]+)\d+"([^>]*)>(.*?)</c>', row
            )
        }
        for row in re.findall(r"(?s)<row.*?</row>", parts[f"xl/{target}"])
    ]


def workbook_region_reports(shop):
    sheets = (
        _call_or_none(sheet_rows, row["content"], "Sales") or []
        for row in _files(shop, "workbooks")
    )
    records = [cells for sheet in sheets for cells in sheet[1:] if cells]
    for key, rows in _group_by(
        records,
        lambda cells: tuple(str(cells[c]) if c in cells else None for c in "AB"),
    ):
        quantities, revenues = (
            [_none_if_wrong_type(cells.get(column), Decimal) or 0 for cells in rows]
            for column in "CD"
        )
        yield *key, len(rows), int(sum(quantities)), sum(map(_round_to_cents, revenues))


def _get_page_items(body):
    return _none_if_wrong_type(
        body.get("items") if isinstance(body, dict) else body, list
    )


def _read_endpoint_records(bodies, endpoint):
    records = []
    for page in count(1):
        try:
            body = json.loads(bodies[f"{endpoint}/{page}.json"])
        except (KeyError, TypeError, ValueError):
            return records, False
        items = _get_page_items(body)
        records += [
            (page, record_no, item)
            for record_no, item in enumerate([body] if items is None else items, 1)
        ]
        if not items:
            return records, True


def api_active_users_ingest(shop):
    bodies = {
        row["object_key"]: row["content"] for row in _read_objects(shop, "api-users")
    }
    for endpoint in {key.rpartition("/")[0] for key in bodies}:
        records, is_complete = _read_endpoint_records(bodies, endpoint)
        for page, record_no, user in records:
            if isinstance(user, dict) and user.get("status") == "active":
                yield endpoint, page, record_no, _none_if_wrong_type(
                    user.get("id"), int
                ), _none_if_wrong_type(user.get("username"), str), is_complete


def _read_api_products(shop):
    pages = (
        _get_page_items(_call_or_none(json.loads, row["content"])) or []
        for row in _files(shop, "api-products")
    )
    return {
        item["id"]: item
        for page in pages
        for item in page
        if type(_call_or_none(lambda: item["id"])) is int
    }


def catalog_api_drift(shop):
    catalog = {
        row["product_id"]: (row["product_name"], row["category"])
        for row in read_table(shop, "products")
    }
    api = {
        key: (item.get("name"), item.get("category"))
        for key, item in _read_api_products(shop).items()
    }
    for key in catalog | api:
        if catalog.get(key) != api.get(key):
            change = (
                "added"
                if key not in catalog
                else "removed" if key not in api else "changed"
            )
            yield key, change, *catalog.get(key, (None, None)), *api.get(
                key, (None, None)
            )


def multi_source_category_revenue(shop):
    products = _read_api_products(shop)
    user_ids = {row["user_id"] for row in read_table(shop, "user_profiles")}
    recent_orders = (
        row
        for row in read_table(shop, "shop_orders")
        if row["order_time"] >= utc("2025-01-02")
    )
    matched_orders = (
        row
        for row in recent_orders
        if row["user_id"] in user_ids and row["product_id"] in products
    )
    for category, orders in _group_by(
        matched_orders, lambda row: products[row["product_id"]].get("category")
    ):
        amounts = [
            row["price"] * row["quantity"]
            for row in orders
            if None not in (row["price"], row["quantity"])
        ]
        yield category, len(orders), len({row["user_id"] for row in orders}), (
            sum(amounts) if amounts else None
        )


def json_order_import_unwind(shop):
    documents = []
    for row in _files(shop, "order-exports"):
        if row["object_key"].endswith(".jsonl"):
            documents += [
                _call_or_none(json.loads, line)
                for line in _decode_text(row).split("\n")
            ]
        else:
            documents += (
                _none_if_wrong_type(_call_or_none(json.loads, _decode_text(row)), list)
                or []
            )
    orders = (
        order
        for order in documents
        if isinstance(order, dict) and order.get("status") != "cancelled"
    )
    items = (item for order in orders for item in order.get("items") or [])
    for product, lines in _group_by(items, lambda item: item.get("product")):
        quantities = [
            _none_if_wrong_type(line.get("quantity"), int) or 0 for line in lines
        ]
        prices = [
            _round_to_cents(_none_if_wrong_type(line.get("price"), int, float) or 0)
            for line in lines
        ]
        yield product, len(lines), sum(quantities), sum(
            q * p for q, p in zip(quantities, prices, strict=True)
        )


def xml_inventory_upsert(shop):
    inventory = {}
    for row in _files(shop, "inventory-feeds"):
        for item in (
            _call_or_none(
                lambda content: ElementTree.fromstring(content).findall("item"),
                row["content"],
            )
            or []
        ):
            paths = ("product", "category", "pricing/unit_price", "stock")
            product, category, price, stock = (
                item.findtext(path, "").strip() or None for path in paths
            )
            if sku := item.get("sku", "").strip():
                *insert_values, _, upsert_count = inventory.get(
                    sku,
                    (
                        sku,
                        product,
                        category,
                        _call_or_none(_round_to_cents, price),
                        None,
                        0,
                    ),
                )
                inventory[sku] = (
                    *insert_values,
                    _call_or_none(int, stock),
                    upsert_count + 1,
                )
    return inventory.values()


def _format(row):
    extension = re.search(
        r"\.(zip|tar|tgz|tbz2|txz|tar\.gz|tar\.bz2|tar\.xz)$", row["object_key"].lower()
    )
    return extension and ARCHIVE_FORMAT_BY_EXTENSION.get(extension[1], extension[1])


def _extract_archive(row):
    """Return (name, content) for each archive entry. Content is None for directories."""
    if _format(row) == "zip":
        with zipfile.ZipFile(io.BytesIO(row["content"])) as archive:
            return [
                (entry.filename, None if entry.is_dir() else archive.read(entry))
                for entry in archive.infolist()
            ]
    with tarfile.open(
        fileobj=io.BytesIO(row["content"]), mode=f"r:{_format(row)[4:]}"
    ) as archive:
        return [
            (entry.name, None if entry.isdir() else archive.extractfile(entry).read())
            for entry in archive
        ]


def _read_archive_members(shop):
    archives = (
        (row, _call_or_none(_extract_archive, row) or [])
        for row in _files(shop, "log-archives")
    )
    return [
        (row, name, data)
        for row, entries in archives
        for name, data in entries
        if data is not None
    ]


def archive_extract(shop):
    return [
        (
            row["version_id"],
            row["object_key"],
            name,
            len(data),
            hashlib.sha256(data).hexdigest(),
        )
        for row, name, data in _read_archive_members(shop)
        if not name.endswith(".tmp")
    ]


def archive_info(shop):
    for row in _files(shop, "log-archives", "releases"):
        entries = _call_or_none(_extract_archive, row)
        size = len(row["content"])
        if entries is None:
            yield row["version_id"], _format(row), (
                "unreadable" if _format(row) else "unknown_format"
            ), size, *[None] * 4
        else:
            sizes = [len(data) for _, data in entries if data is not None]
            savings_pct = (1 - size / sum(sizes)) * 100 if sum(sizes) else 0.0
            yield row["version_id"], _format(row), "ok", size, len(sizes), len(
                entries
            ) - len(sizes), sum(sizes), savings_pct


def archive_manifest_diff(shop):
    readable_archives = (
        row
        for row in _files(shop, "releases")
        if _call_or_none(_extract_archive, row) is not None
    )
    for key, versions in _group_by(readable_archives, lambda row: row["object_key"]):
        for pair in pairwise(versions):
            old, new = (
                {
                    name: len(data)
                    for name, data in _extract_archive(row)
                    if data is not None
                }
                for row in pair
            )
            for name in old | new:
                if old.get(name) != new.get(name):
                    change = (
                        "added"
                        if name not in old
                        else "removed" if name not in new else "changed"
                    )
                    yield pair[1]["version_id"], name, key, change, old.get(
                        name
                    ), new.get(name)


def log_archive_error_extract(shop):
    for row, name, data in _read_archive_members(shop):
        if name.endswith(".csv"):
            for record in csv.DictReader(
                io.StringIO(data.decode("utf-8-sig"), newline="")
            ):
                if (
                    None not in record
                    and None not in record.values()
                    and record.get("level") == "ERROR"
                ):
                    fields = (
                        record.get(column) or None
                        for column in ("service", "host", "message")
                    )
                    yield row["version_id"], name, _call_or_none(
                        _parse_timestamp, record.get("ts")
                    ), *fields


def log_file_parse(shop):
    for row in _files(shop, "log-files"):
        for line_no, line in enumerate(re.split(r"\r?\n", _decode_text(row)), 1):
            match = re.fullmatch(r"(\S{20}) ([A-Za-z]+) \[([^\]]+)\] (.*)", line)
            if match and _call_or_none(_parse_timestamp, match[1]):
                duration_match = re.fullmatch(
                    r"(.*) duration_ms=([0-9]{1,9})", match[4]
                )
                message_fields = (
                    (duration_match[1], int(duration_match[2]))
                    if duration_match
                    else (match[4], None)
                )
                yield row["version_id"], line_no, _parse_timestamp(match[1]), match[
                    2
                ], match[3], *message_fields, None
            elif line:
                yield row["version_id"], line_no, *[None] * 5, line


def log_files_recompress(shop):
    contents = {
        row["version_id"]: _call_or_none(_plain, row)
        for row in _files(shop, "log-files")
    }
    return [
        (key, len(data), hashlib.sha256(data).hexdigest())
        for key, data in contents.items()
        if data is not None
    ]


def folder_backup_restore(shop):
    for key, row in {
        row["object_key"]: row for row in _read_objects(shop, "shared-files")
    }.items():
        if (
            not row["is_delete_marker"]
            and row["content"] is not None
            and not key.endswith(".tmp")
        ):
            restored = (
                key,
                len(row["content"]),
                hashlib.sha256(row["content"]).hexdigest(),
            )
            yield "full", *restored
            if utc("2025-01-31") <= row["last_modified"] < utc("2025-02-01"):
                yield "incremental", *restored


def _strip_non_content_markup(page):
    return re.sub(r"(?is)<!--.*?-->|<(script|style)\b.*?</\1>", "<gap>", page)


def _extract_visible_text(markup, separator=""):
    return re.sub(
        r"[ \t\n\f\r]+",
        " ",
        html.unescape(re.sub(r"</?[A-Za-z][^>]*>", separator, markup)),
    ).strip(" ")


def html_page_text(shop):
    for row in read_table(shop, "pages"):
        page = _strip_non_content_markup(row["html"] or "")
        elements = (
            re.search(rf"(?is)<{tag}\b[^>]*>(.*?)(?:</{tag}>|\Z)", page)
            for tag in ("title", "h1", "article")
        )
        lang = re.search(r'(?i)<html[^>]* lang="([^"]*)"', page)
        links = re.findall(r"(?i)<a [^>]*href", page)
        yield row["page_id"], *(
            match and _extract_visible_text(match[1], " ") for match in elements
        ), lang and lang[1], len(links)


def html_links(shop):
    for row in _files(shop, "site-pages"):
        for link_no, link in enumerate(
            re.finditer(
                r'(?is)<a href="([^"]*)">(.*?)</a>',
                _strip_non_content_markup(_decode_text(row)),
            ),
            1,
        ):
            href = html.unescape(link[1]).strip()
            yield row["version_id"], link_no, href, urljoin(
                f"https://{row['object_key']}", href
            ), _extract_visible_text(link[2])


def html_tables(shop):
    for row in _files(shop, "site-pages"):
        for table_no, table in enumerate(
            re.findall(
                r"(?is)<table.*?</table>", _strip_non_content_markup(_decode_text(row))
            ),
            1,
        ):
            for row_no, row_html in enumerate(
                re.split(r"(?i)<tr\b[^>]*>", table)[1:], 1
            ):
                cells = re.split(r"(?i)<(t[dh])\b[^>]*>", row_html)[1:]
                for cell_no, (tag, cell) in enumerate(
                    zip(cells[::2], cells[1::2], strict=True), 1
                ):
                    yield row[
                        "version_id"
                    ], table_no, row_no, cell_no, tag.lower() == "th", _extract_visible_text(
                        cell
                    )


def customer_update_one(shop):
    users = sorted(read_table(shop, "user_profiles"), key=lambda user: user["user_id"])
    rows = [
        [*map(user.get, ("user_id", "email", "username", "age", "country")), 0, 0]
        for user in users
    ]
    for _, _, email, age, country, _ in _read_csv_records(
        shop, "raw-customers", (int, str, str, int, str, _round_to_cents)
    ):
        if email is None:
            continue
        if row := next((row for row in rows if row[1] == email), None):
            row[3:] = age, country, row[5] + 1, row[6] + (row[3:5] != [age, country])
        else:
            rows.append([None, email, None, age, country, 0, 0])
    return map(tuple, rows)


def xml_feed_extract(shop):
    def get_text(item, tag):
        return _call_or_none(lambda: "".join(item.find(tag).itertext()).strip()) or None

    for row in _files(shop, "inventory-feeds"):
        root = _call_or_none(ElementTree.fromstring, row["content"])
        if root is None:
            yield row["version_id"], row["object_key"], False, None, None, None, None
            continue
        items = root.findall("item")
        low_stock_skus = [
            item.get("sku", "").strip()
            for item in items
            if _call_or_none(lambda i: float(get_text(i, "stock")) < 10, item)
        ]
        currencies = [
            _call_or_none(
                lambda i: i.find("pricing").find("unit_price").get("currency"), item
            )
            for item in items
        ]
        first_product = get_text(items[0], "product") if items else None
        yield row["version_id"], row["object_key"], True, len(items), first_product, [
            *filter(None, low_stock_skus)
        ], currencies.count("EUR")
